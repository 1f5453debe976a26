SELECT item_id, location_id, location_name FROM $sited_stock
