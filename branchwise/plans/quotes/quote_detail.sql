SELECT a.branch_code, q.*,
       month(order_date)::INT AS order_month, year(order_date)::INT AS order_year
FROM quote_lines q JOIN address_book a ON a.address_id = q.location_id
WHERE a.branch_code IS NOT NULL
