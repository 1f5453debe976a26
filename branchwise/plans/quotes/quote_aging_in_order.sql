SELECT sales_location, day_range, open_value
FROM $quote_aging JOIN $age_ranges USING (day_range)
ORDER BY sales_location, youngest
