SELECT * EXCLUDE (branch_code) FROM $branch_order_lines WHERE branch_code = 'BRL'
