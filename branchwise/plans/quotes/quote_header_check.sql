SELECT *, header_lines IS DISTINCT FROM actual_lines AS lines_differ,
       header_total IS DISTINCT FROM actual_total AS total_differs
FROM (
    SELECT order_no, max(line_count) AS header_lines, count(*) AS actual_lines,
           max(total_price) AS header_total,
           coalesce(sum(extended_price), 0)::DECIMAL(28,4) AS actual_total
    FROM quote_lines
    GROUP BY order_no
)
WHERE lines_differ OR total_differs
