SELECT item_id, max(moving_average_cost) AS highest_mac, max(standard_cost) AS highest_std_cost,
       sum(qty_on_hand - qty_allocated - qty_backordered)::DECIMAL(28,4) AS total_qty_available
FROM item_locations
WHERE qty_on_hand <> 0
GROUP BY item_id
