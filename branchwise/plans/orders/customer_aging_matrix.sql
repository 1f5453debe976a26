SELECT branch_code, customer_id, coalesce(COLUMNS('^value_'), 0)::DECIMAL(28,4)
FROM (
    SELECT branch_code, customer_id,
           sum(open_value) FILTER (age BETWEEN 1 AND 30) AS value_0_30,
           sum(open_value) FILTER (age BETWEEN 31 AND 60) AS value_30_60,
           sum(open_value) FILTER (age BETWEEN 61 AND 90) AS value_60_90,
           sum(open_value) FILTER (age BETWEEN 91 AND 180) AS value_90_180,
           sum(open_value) FILTER (age > 180) AS value_over_180,
           sum(open_value) FILTER (age <= 0 OR age IS NULL) AS value_unaged,
           sum(open_value) AS value_total
    FROM $aged_orders
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
