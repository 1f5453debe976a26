WITH valued AS (
    SELECT h.supplier_id, h.inventory_return_hdr_uid, h.date_created,
           CASE WHEN extended_price = 0
                THEN round((qty_returned - qty_vouched)::DECIMAL(19,4) * moving_average_cost, 2)
                     ::DECIMAL(32,4)
                ELSE extended_price END AS line_value
    FROM return_lines l
    JOIN return_headers h USING (inventory_return_hdr_uid)
    LEFT JOIN item_locations USING (inv_mast_uid, location_id)
    WHERE l.row_status_flag NOT IN (974, 975, 976) AND h.supplier_id IS NOT NULL
)
SELECT supplier_id, address_name AS supplier_name,
       count(DISTINCT inventory_return_hdr_uid) AS return_count, count(*) AS row_count,
       count(*) - count(line_value) AS unvalued_rows,
       coalesce(sum(line_value), 0)::DECIMAL(28,4) AS open_value,
       min(date_created) AS oldest_created
FROM valued LEFT JOIN address_book ON address_id = supplier_id
GROUP BY ALL
