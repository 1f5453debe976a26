WITH statuses(code, status) AS (
    VALUES (702, 'Open'), (974, 'Shipped'), (975, 'Vouched'), (976, 'Canceled'), (977, 'Held')
)
SELECT h.buyer_id, h.date_created, h.inventory_return_hdr_uid, h.location_id, h.return_number,
       h.rma_number, h.ship2_name, h.supplier_id, l.extended_price,
       CASE WHEN l.extended_price = 0
            THEN round((l.qty_returned - l.qty_vouched)::DECIMAL(19,4) * s.moving_average_cost, 2)
            ELSE 0 END::DECIMAL(32,2) AS calc_ext_price,
       u.extended_cost_home AS unvouch_cost, l.item_id, l.line_number, l.qty_picked, l.qty_returned,
       l.qty_to_return, l.qty_vouched, of_line.status AS line_status,
       of_header.status AS header_status, l.supplier_part_number, l.unit_price AS l_unit_price,
       l.unit_quantity AS l_unit_quantity, a.address_name AS location_name,
       year(h.date_created)::INT AS created_year
FROM return_lines l
JOIN return_headers h USING (inventory_return_hdr_uid)
JOIN statuses of_line ON of_line.code = l.row_status_flag
JOIN statuses of_header ON of_header.code = h.row_status_flag
JOIN address_book a ON a.address_id = h.location_id
JOIN item_locations s ON s.inv_mast_uid = l.inv_mast_uid AND s.location_id = h.location_id
LEFT JOIN unvouched_lines u
  ON u.unvouched_document_no = h.return_number::VARCHAR AND u.line_number = l.line_number
WHERE l.row_status_flag IN (702, 977)
