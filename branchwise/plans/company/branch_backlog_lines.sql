SELECT branch_code, backlog.* EXCLUDE (parsed, date_text)
FROM (
    SELECT 'quotes' AS report, * FROM quote_lines
    UNION ALL BY NAME
    SELECT 'orders' AS report, * FROM $dated_orders
) backlog
JOIN address_book ON address_id = location_id
WHERE branch_code IS NOT NULL
