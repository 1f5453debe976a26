SELECT branch_code, count(order_date) AS good_rows,
       count(order_no) FILTER (coalesce(date_text, '') = '') AS missing_rows,
       count(*) FILTER (date_text <> '' AND order_date IS NULL) AS bad_rows,
       min(order_no) FILTER (date_text <> '' AND order_date IS NULL) AS first_bad_order,
       bad_rows = 0 AS passes
FROM address_book LEFT JOIN $dated_orders ON location_id = address_id
WHERE branch_code IS NOT NULL
GROUP BY branch_code
