SELECT order_no, line_no, date_text AS entered, order_date FROM $dated_orders
