SELECT * FROM (
    SELECT branch_code, customer_name, created_by, last_name, order_no, po_no, job_name, item_id,
           order_month, order_year, coalesce(sum(open_value), 0)::DECIMAL(28,4) AS open_value
    FROM $quote_detail
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
