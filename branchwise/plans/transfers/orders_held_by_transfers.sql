SELECT transfer_no, days_since_created, count(DISTINCT o.order_no) AS order_count,
       count(DISTINCT o.customer_id) AS customer_count,
       coalesce(sum(o.open_value), 0)::DECIMAL(28,4) AS waiting_value
FROM $stuck_transfers
LEFT JOIN (SELECT DISTINCT * FROM order_po_links) l ON l.po_no = transfer_no
LEFT JOIN open_order_lines o ON o.order_no = l.order_number AND o.line_no = l.line_number
GROUP BY ALL
