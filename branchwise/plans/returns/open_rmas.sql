SELECT * RENAME (
    order_no AS rma_number, location_id AS sales_location_id, location_name AS sales_location_name
), year(order_date)::INT AS order_year
FROM rma_lines
WHERE qty_open > 0
