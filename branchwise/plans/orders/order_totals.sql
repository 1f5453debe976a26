SELECT branch_code, order_no, coalesce(sum(open_value), 0)::DECIMAL(28,4) AS exact_value,
       round_even(exact_value, 0)::BIGINT AS open_value
FROM $open_order_detail
GROUP BY branch_code, order_no
