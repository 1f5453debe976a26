SELECT return_number, line_number, item_id, location_id, supplier_id,
       h.row_status_flag AS header_status_flag
FROM $pending_return_lines JOIN return_headers h USING (inventory_return_hdr_uid)
