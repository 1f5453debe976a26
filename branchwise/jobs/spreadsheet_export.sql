SELECT branch_code, order_no, line_no, order_date, customer_name, po_no, job_name, item_id,
       part_number, item_desc, extended_desc, open_value
FROM $quote_detail
