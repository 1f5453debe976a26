SELECT branch_code, coalesce(place, 0)::INT AS row_no, place IS NULL AS is_empty,
       order_no, line_no, item_id, open_value
FROM $branch_list
LEFT JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY branch_code
        ORDER BY order_no, line_no, item_id NULLS FIRST, open_value NULLS FIRST
    ) AS place
    FROM $open_order_detail
    QUALIFY place <= 5
) USING (branch_code)
