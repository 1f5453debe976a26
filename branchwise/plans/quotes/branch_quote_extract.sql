SELECT * EXCLUDE (branch_code, order_month, order_year) FROM $quote_detail WHERE branch_code = 'BRL'
