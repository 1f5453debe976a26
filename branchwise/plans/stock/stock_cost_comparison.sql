SELECT item_id, location_id, standard_cost, max(standard_cost) OVER item AS highest_std_cost,
       moving_average_cost, max(moving_average_cost) OVER item AS highest_mac
FROM item_locations
WHERE qty_on_hand <> 0
WINDOW item AS (PARTITION BY item_id)
