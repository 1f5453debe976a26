SELECT po_no, max(order_number) AS order_number
FROM order_po_links
WHERE po_no IS NOT NULL
GROUP BY po_no
