SELECT order_no, line_no, order_date,
       floor(epoch(TIMESTAMP '2025-06-25 12:00:00' - order_date) / 86400)::INT AS days_open
FROM $dated_orders
