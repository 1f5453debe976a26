SELECT branch_code, count(*) AS row_count, 'Weekly_OrdersnQuotes_report_25_Jun_2025' AS run_label
FROM $aged_orders
WHERE sales_location IS NOT NULL AND day_range IS NOT NULL
GROUP BY branch_code
