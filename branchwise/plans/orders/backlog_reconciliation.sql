SELECT branch_code,
       CASE WHEN sales_location IS NULL THEN 'no_location'
            WHEN age IS NULL THEN 'no_date'
            WHEN age < 0 THEN 'future'
            WHEN age = 0 THEN 'same_day'
            ELSE 'counted' END AS aging_status,
       created_by IS NOT NULL AND customer_name IS NOT NULL AND po_no IS NOT NULL
           AS in_taker_summary,
       count(*) AS row_count, coalesce(sum(open_value), 0)::DECIMAL(28,4) AS open_value
FROM $aged_orders
GROUP BY ALL
