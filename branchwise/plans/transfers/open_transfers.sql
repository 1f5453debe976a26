SELECT transfer_no, origin.address_name AS from_name, destination.address_name AS to_name,
       transfer_date::DATE AS transfer_date, shipping_date::DATE AS shipping_date, shipped_flag,
       received_date::DATE AS received_date,
       (SELECT max(order_number) FROM order_po_links WHERE po_no = transfer_no) AS order_number,
       created_by, date_created::DATE AS date_created,
       coalesce(carrier.address_name, '') AS carrier_name, approved, 'N' AS completed,
       complete_flag,
       coalesce(transfer_tracking_no, 'Not available (blank)') AS transfer_tracking_no,
       delete_flag, (DATE '2025-06-25' - transfer_date::DATE)::INT AS days_since_created
FROM transfers
LEFT JOIN address_book origin ON origin.address_id = from_location_id
LEFT JOIN address_book destination ON destination.address_id = to_location_id
LEFT JOIN address_book carrier ON carrier.address_id = carrier_id
WHERE delete_flag <> 'Y' AND complete_flag <> 'Y'
