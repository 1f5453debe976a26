SELECT o.order_no, o.line_no, o.customer_id, o.item_id, o.unit_price,
       q.order_no AS quote_no, q.order_date AS quote_date, q.unit_price AS quoted_price,
       (o.unit_price - q.unit_price)::DECIMAL(19,4) AS price_change
FROM (SELECT *, row_number() OVER () AS row_id FROM $dated_orders) o
LEFT JOIN quote_lines q
  ON q.customer_id = o.customer_id AND q.item_id = o.item_id
 AND q.order_date BETWEEN o.order_date - INTERVAL 90 DAY AND o.order_date
QUALIFY row_number() OVER (
    PARTITION BY row_id
    ORDER BY q.order_date DESC, q.order_no DESC, q.line_no, q.unit_price NULLS LAST
) = 1
