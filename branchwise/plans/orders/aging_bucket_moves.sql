SELECT branch_code, coalesce(earlier.day_range, 'new') AS from_range,
       coalesce(o.day_range, 'new') AS to_range, count(*) AS row_count,
       coalesce(sum(open_value), 0)::DECIMAL(28,4) AS open_value
FROM $aged_orders o
LEFT JOIN $age_ranges earlier ON age - 7 BETWEEN earlier.youngest AND earlier.oldest
WHERE order_date IS NOT NULL
GROUP BY ALL
