WITH reports AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2021-01-06 12:00:00', TIMESTAMP '2025-06-25 12:00:00', INTERVAL 7 DAY
    )) AS taken_at
), versions AS (
    SELECT branch_code, order_no, line_no, date_last_modified, qty_open, open_value,
           min(order_date) OVER (PARTITION BY branch_code, order_no, line_no) AS ordered
    FROM $open_order_detail
), shown AS (
    SELECT * FROM reports JOIN versions ON coalesce(date_last_modified <= taken_at, true)
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, branch_code, order_no, line_no
        ORDER BY date_last_modified DESC NULLS LAST, qty_open NULLS LAST, open_value NULLS LAST
    ) = 1
)
SELECT taken_at::DATE AS report_date, branch_code, day_range, count(*) AS open_lines,
       round_even(coalesce(sum(open_value), 0), 0)::BIGINT AS open_value
FROM shown
JOIN $age_ranges ON floor(epoch(taken_at - ordered) / 86400) BETWEEN youngest AND oldest
WHERE qty_open IS DISTINCT FROM 0
GROUP BY ALL
