SELECT return_number, line_number, l.item_id, location_id, moving_average_cost
FROM $pending_return_lines l
JOIN return_headers USING (inventory_return_hdr_uid)
JOIN item_locations USING (inv_mast_uid, location_id)
