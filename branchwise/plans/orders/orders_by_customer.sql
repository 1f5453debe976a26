SELECT * FROM (
    SELECT branch_code, customer_name, created_by, order_no, salesrep, po_no, job_name, order_date,
           round_even(coalesce(sum(open_value), 0), 0)::BIGINT AS open_value
    FROM $open_order_detail
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
