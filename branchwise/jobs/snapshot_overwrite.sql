SELECT branch_code, count(*) AS row_count, count(DISTINCT order_no) AS order_count,
       coalesce(sum(open_value), 0)::DECIMAL(28,4) AS open_value
FROM $open_order_detail
WHERE branch_code <> 'QWK'
GROUP BY branch_code
