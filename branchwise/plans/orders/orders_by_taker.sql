SELECT * FROM (
    SELECT branch_code, created_by, customer_name, po_no, job_name,
           round_even(coalesce(sum(open_value), 0), 0)::BIGINT AS open_value
    FROM $open_order_detail
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
