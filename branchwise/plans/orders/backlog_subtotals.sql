SELECT (3 - grouping(branch_code) - grouping(created_by) - grouping(customer_name))::INT AS depth,
       branch_code, created_by, customer_name, count(DISTINCT order_no) AS order_count,
       round_even(coalesce(sum(open_value), 0), 0)::BIGINT AS open_value
FROM $open_order_detail
GROUP BY ROLLUP (branch_code, created_by, customer_name)
HAVING count(*) > 0
