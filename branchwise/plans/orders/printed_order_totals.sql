SELECT branch_code, order_no, format('{:,}', open_value) AS amount_text FROM $order_totals
