WITH members AS (
    SELECT DISTINCT item_id, group_id
    FROM item_locations JOIN $interchangeable_items USING (inv_mast_uid)
    WHERE group_size > 1
), allocation AS (
    FROM $order_stock_allocation
), spare AS (
    SELECT group_id, source_loc_id, item_id AS substitute_id,
           (on_hand - coalesce(filled, 0))::DECIMAL(28,4) AS substitute_qty
    FROM (
        SELECT item_id, location_id AS source_loc_id, sum(qty_on_hand) AS on_hand
        FROM item_locations WHERE qty_on_hand > 0 GROUP BY ALL
    )
    LEFT JOIN (SELECT item_id, source_loc_id, sum(qty_filled) AS filled FROM allocation GROUP BY ALL)
        USING (item_id, source_loc_id)
    JOIN members USING (item_id)
)
SELECT order_no, item_id, source_loc_id, qty_short, substitute_id, substitute_qty
FROM allocation JOIN members USING (item_id) JOIN spare USING (group_id, source_loc_id)
WHERE qty_short > 0 AND substitute_qty > 0 AND substitute_id <> item_id
QUALIFY row_number() OVER (
    PARTITION BY order_no, item_id, source_loc_id ORDER BY substitute_qty DESC, substitute_id
) = 1
