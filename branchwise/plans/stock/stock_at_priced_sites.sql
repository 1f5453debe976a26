SELECT item_id, location_id, location_name, qty_on_hand
FROM $sited_stock
WHERE location_name <> 'NURROWEN'
