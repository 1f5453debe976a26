SELECT order_no, count(*) AS open_lines, coalesce(sum(open_value), 0)::DECIMAL(28,4) AS open_value,
       max(date_last_modified) AS last_modified
FROM $order_backlog_upsert
GROUP BY order_no
