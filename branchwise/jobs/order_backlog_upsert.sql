SELECT order_no, line_no, qty_open, open_value, date_last_modified
FROM open_order_lines
QUALIFY qty_open IS DISTINCT FROM 0 AND row_number() OVER (
    PARTITION BY order_no, line_no
    ORDER BY date_last_modified DESC NULLS LAST, qty_open NULLS LAST, open_value NULLS LAST
) = 1
