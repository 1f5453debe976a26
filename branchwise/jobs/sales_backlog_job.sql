SELECT *, 'Wednesday_OrdersnQuotes_report_25_Jun_2025' AS run_label
FROM (
    SELECT 'quotes' AS report, * FROM $quote_aging
    UNION ALL
    SELECT 'orders', * FROM $order_aging
)
