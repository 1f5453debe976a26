WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.order_number, b.order_number AS neighbour
    FROM order_po_links a JOIN order_po_links b USING (po_no)
), reached AS (
    SELECT order_number, order_number AS other FROM order_po_links
    UNION
    SELECT r.order_number, n.neighbour FROM reached r JOIN neighbours n ON n.order_number = r.other
)
SELECT r.order_number, min(r.other) AS group_id, count(DISTINCT r.other) AS group_size,
       count(DISTINCT t.transfer_no) AS open_transfer_count
FROM reached r
JOIN order_po_links l ON l.order_number = r.other
LEFT JOIN $open_transfers t ON t.transfer_no = l.po_no
GROUP BY r.order_number
