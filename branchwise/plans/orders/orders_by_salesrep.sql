SELECT branch_code, salesrep, round_even(coalesce(sum(open_value), 0), 0)::BIGINT AS open_value
FROM $open_order_detail
WHERE salesrep IS NOT NULL
GROUP BY ALL
