WITH demand AS (
    SELECT item_id, source_loc_id, order_no, sum(qty_open) AS wanted, min(order_date) AS ordered
    FROM $dated_orders
    WHERE qty_open > 0 AND item_id IS NOT NULL AND source_loc_id IS NOT NULL
    GROUP BY ALL
), supply AS (
    SELECT item_id, location_id AS source_loc_id, sum(qty_on_hand) AS on_hand
    FROM item_locations
    WHERE qty_on_hand > 0
    GROUP BY ALL
), served AS (
    SELECT *, least(coalesce(on_hand, 0), sum(wanted) OVER queue)
              - least(coalesce(on_hand, 0), sum(wanted) OVER queue - wanted) AS filled
    FROM demand LEFT JOIN supply USING (item_id, source_loc_id)
    WINDOW queue AS (PARTITION BY item_id, source_loc_id ORDER BY ordered NULLS LAST, order_no)
)
SELECT item_id, source_loc_id, order_no, wanted::DECIMAL(28,4) AS qty_wanted,
       filled::DECIMAL(28,4) AS qty_filled, (wanted - filled)::DECIMAL(28,4) AS qty_short
FROM served
