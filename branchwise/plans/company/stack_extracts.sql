SELECT report, order_no, line_no, location_id, order_date, customer_name, last_name, salesrep,
       item_id, qty_ordered, qty_open, open_value
FROM (
    SELECT 'quotes' AS report, * FROM quote_lines
    UNION ALL BY NAME
    SELECT 'orders' AS report, * FROM $dated_orders
)
