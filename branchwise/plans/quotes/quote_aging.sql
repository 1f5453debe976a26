SELECT sales_location, day_range, round_even(coalesce(sum(open_value), 0), 0)::BIGINT AS open_value
FROM $quote_detail
JOIN $age_ranges
  ON floor(epoch(TIMESTAMP '2025-06-25 12:00:00' - order_date) / 86400) BETWEEN youngest AND oldest
WHERE sales_location IS NOT NULL
GROUP BY ALL
