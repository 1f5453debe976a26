SELECT sales_location, day_range, order_no, line_no, open_value
FROM $aged_orders
WHERE sales_location IS NOT NULL AND day_range IS NOT NULL
