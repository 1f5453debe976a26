SELECT return_number, l.line_number, item_id, extended_cost_home AS unvouch_cost
FROM $pending_return_lines l
JOIN return_headers USING (inventory_return_hdr_uid)
LEFT JOIN unvouched_lines u
  ON u.unvouched_document_no = return_number::VARCHAR AND u.line_number = l.line_number
