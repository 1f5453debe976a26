SELECT DISTINCT inventory_return_hdr_uid, return_number, location_id, supplier_id, date_created,
       line_number, item_id, qty_to_return, unit_price
FROM return_lines l JOIN return_headers USING (inventory_return_hdr_uid)
WHERE l.row_status_flag NOT IN (974, 975, 976)
