WITH versions AS (
    SELECT (order_no, line_no) AS line, date_last_modified AS edited, [qty_open, open_value] AS state,
           qty_open IS NOT DISTINCT FROM 0 AS closed, if(closed, 0, coalesce(open_value, 0)) AS worth
    FROM open_order_lines
    QUALIFY row_number() OVER (
        PARTITION BY line, edited ORDER BY qty_open NULLS LAST, open_value NULLS LAST
    ) = 1
), changes AS (
    SELECT *, row_number() OVER history = 1 AS is_first,
           lag(closed, 1, false) OVER history AS was_closed,
           worth - lag(worth, 1, 0) OVER history AS change
    FROM versions
    WINDOW history AS (PARTITION BY line ORDER BY edited NULLS FIRST)
    QUALIFY state IS DISTINCT FROM lag(state) OVER history
)
SELECT edited::DATE - ((isodow(edited) + 4) % 7)::INT AS week_start,
       count(DISTINCT line) FILTER (NOT closed AND is_first) AS new_lines,
       count(DISTINCT line) FILTER (NOT closed AND NOT is_first) AS edited_lines,
       count(DISTINCT line) FILTER (closed AND NOT was_closed) AS closed_lines,
       sum(change)::DECIMAL(28,4) AS value_change
FROM changes
GROUP BY ALL
