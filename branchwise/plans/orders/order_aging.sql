SELECT sales_location, day_range, round_even(coalesce(sum(open_value), 0), 0)::BIGINT AS open_value
FROM $aged_orders
WHERE sales_location IS NOT NULL AND day_range IS NOT NULL
GROUP BY ALL
