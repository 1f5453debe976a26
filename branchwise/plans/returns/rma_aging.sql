SELECT sales_location_name AS sales_location, day_range,
       round_even(coalesce(sum(open_line_value), 0), 0)::BIGINT AS open_value
FROM $open_rmas
JOIN $age_ranges
  ON floor(epoch(TIMESTAMP '2025-06-25 12:00:00' - order_date) / 86400) BETWEEN youngest AND oldest
WHERE sales_location_name IS NOT NULL
GROUP BY ALL
