WITH statuses(code, status) AS (
    VALUES (702, 'Open'), (974, 'Shipped'), (975, 'Vouched'), (976, 'Canceled'), (977, 'Held')
)
SELECT h.row_status_flag AS header_code, l.row_status_flag AS line_code,
       hs.status AS header_status, ls.status AS line_status,
       CASE WHEN l.row_status_flag IN (974, 975, 976) THEN 'finished'
            WHEN ls.status IS NULL THEN 'unnamed_line'
            WHEN hs.status IS NULL THEN 'unnamed_header'
            ELSE 'pending' END AS outcome,
       count(*) AS row_count, count(DISTINCT inventory_return_hdr_uid) AS return_count,
       coalesce(sum(extended_price), 0)::DECIMAL(28,4) AS line_value
FROM return_lines l JOIN return_headers h USING (inventory_return_hdr_uid)
LEFT JOIN statuses hs ON hs.code = h.row_status_flag
LEFT JOIN statuses ls ON ls.code = l.row_status_flag
GROUP BY ALL
