SELECT (row_number() OVER (ORDER BY sales_location, youngest))::INT AS row_no,
       sales_location, day_range, format('{:,}', open_value) AS amount_text,
       'Weekly_OrdersnQuotes_report_25_Jun_2025' AS run_label
FROM $order_aging JOIN $age_ranges USING (day_range)
