SELECT branch_code, order_year, order_month,
       coalesce(sum(open_value), 0)::DECIMAL(28,4) AS open_value
FROM $quote_detail
WHERE order_date IS NOT NULL
GROUP BY ALL
