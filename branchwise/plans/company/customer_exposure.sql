WITH lines AS (
    SELECT 'quote' AS kind, customer_id, customer_name, order_no, open_value
    FROM quote_lines
    WHERE completed IS DISTINCT FROM 'Y' AND cancel_flag IS DISTINCT FROM 'Y'
    UNION ALL
    SELECT 'order', customer_id, customer_name, order_no, open_value FROM open_order_lines
    UNION ALL
    SELECT 'rma', customer_id, customer_name, order_no, open_line_value
    FROM rma_lines
    WHERE qty_open > 0
), names AS (
    SELECT customer_id, customer_name AS usual_name
    FROM lines
    WHERE customer_name IS NOT NULL
    GROUP BY customer_id, customer_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, customer_name) = 1
)
SELECT customer_id, usual_name AS customer_name,
       count(DISTINCT order_no) FILTER (kind = 'quote') AS quote_count,
       coalesce(sum(open_value) FILTER (kind = 'quote'), 0)::DECIMAL(28,4) AS quote_value,
       count(DISTINCT order_no) FILTER (kind = 'order') AS order_count,
       coalesce(sum(open_value) FILTER (kind = 'order'), 0)::DECIMAL(28,4) AS order_value,
       count(DISTINCT order_no) FILTER (kind = 'rma') AS rma_count,
       coalesce(sum(open_value) FILTER (kind = 'rma'), 0)::DECIMAL(28,4) AS rma_value
FROM lines LEFT JOIN names USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, usual_name
