WITH edits AS (
    SELECT order_no, line_no, date_last_modified AS valid_from, qty_open, open_value
    FROM open_order_lines
    WHERE date_last_modified IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_no, line_no, date_last_modified
        ORDER BY qty_open NULLS LAST, open_value NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM edits
    WINDOW line AS (PARTITION BY order_no, line_no ORDER BY valid_from)
    QUALIFY row_number() OVER line = 1
         OR qty_open IS DISTINCT FROM lag(qty_open) OVER line
         OR open_value IS DISTINCT FROM lag(open_value) OVER line
)
SELECT order_no, line_no, (row_number() OVER line)::INT AS version_no, valid_from,
       lead(valid_from) OVER line AS valid_to, qty_open, open_value
FROM changes
WINDOW line AS (PARTITION BY order_no, line_no ORDER BY valid_from)
