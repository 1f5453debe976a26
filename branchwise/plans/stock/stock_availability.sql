SELECT item_id, location_id, qty_on_hand, qty_allocated, qty_backordered,
       (qty_on_hand - qty_allocated - qty_backordered)::DECIMAL(20,4) AS qty_available
FROM item_locations
