SELECT transfer_no, order_number, line_number
FROM $unfinished_transfers LEFT JOIN order_po_links ON po_no = transfer_no
