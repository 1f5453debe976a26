SELECT branch_code,
       (row_number() OVER (PARTITION BY branch_code ORDER BY open_value DESC, customer_id))::INT
           AS rank_no,
       customer_id, open_value, order_count, oldest_age
FROM (
    SELECT branch_code, customer_id, coalesce(sum(open_value), 0)::DECIMAL(28,4) AS open_value,
           count(DISTINCT order_no) AS order_count, max(age) AS oldest_age
    FROM $aged_orders
    WHERE customer_id IS NOT NULL AND age > 90
    GROUP BY ALL
)
QUALIFY rank_no <= 10
