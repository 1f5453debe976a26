SELECT group_id, group_size, count(*) FILTER (qty > 0) AS items_available,
       coalesce(sum(qty), 0)::DECIMAL(28,4) AS qty_available
FROM $interchangeable_items
LEFT JOIN (
    SELECT inv_mast_uid, sum(qty_on_hand - qty_allocated - qty_backordered) AS qty
    FROM item_locations GROUP BY ALL
) USING (inv_mast_uid)
WHERE group_size > 1
GROUP BY ALL
