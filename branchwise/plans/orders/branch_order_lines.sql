SELECT branch_code, o.*
FROM open_order_lines o JOIN address_book ON address_id = location_id
WHERE branch_code IS NOT NULL
