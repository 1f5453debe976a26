SELECT order_no, line_no, order_date::TIMESTAMP AS order_date FROM quote_lines
