SELECT * FROM $orders_by_taker WHERE branch_code = 'BRL'
