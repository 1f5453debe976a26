SELECT DISTINCT order_no, job_name FROM $open_order_detail
