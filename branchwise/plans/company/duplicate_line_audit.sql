WITH versions AS (
    SELECT 'quotes' AS report, order_no, line_no, open_value, copies
    FROM (SELECT *, count(*) AS copies FROM quote_lines GROUP BY ALL)
    UNION ALL
    SELECT 'orders', order_no, line_no, open_value, copies
    FROM (SELECT *, count(*) AS copies FROM open_order_lines GROUP BY ALL)
    UNION ALL
    SELECT 'rmas', order_no, line_no, open_line_value, copies
    FROM (SELECT *, count(*) AS copies FROM rma_lines GROUP BY ALL)
)
SELECT report, order_no, line_no, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
       coalesce(sum(open_value * copies) - sum(open_value), 0)::DECIMAL(28,4) AS copied_value
FROM versions
GROUP BY ALL
HAVING row_count > 1
