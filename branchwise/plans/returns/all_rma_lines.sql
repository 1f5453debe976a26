SELECT * RENAME (
    order_no AS rma_number, location_id AS sales_location_id, location_name AS sales_location_name
)
FROM rma_lines
