SELECT inv_mast_uid, location_id, item_id, qty_on_hand,
       (qty_on_hand::DECIMAL(19,4) * moving_average_cost)::DECIMAL(37,8) AS stock_value,
       (SELECT max(order_date) FROM quote_lines q WHERE q.item_id = s.item_id) AS last_quoted
FROM item_locations s
WHERE stockable = 'N' AND qty_on_hand > 0
  AND NOT EXISTS (FROM open_order_lines o WHERE o.item_id = s.item_id AND qty_open > 0)
  AND NOT EXISTS (FROM quote_lines q WHERE q.item_id = s.item_id AND order_date >= '2024-12-27')
