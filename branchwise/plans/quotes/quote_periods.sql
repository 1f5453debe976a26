SELECT order_no, line_no, order_date, month(order_date)::INT AS order_month,
       year(order_date)::INT AS order_year
FROM quote_lines
