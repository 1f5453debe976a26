SELECT *, CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT order_no, line_no, item_id, unit_price,
           quantile_disc(unit_price, 0.5) OVER item AS median_price,
           count(*) OVER item AS priced_rows
    FROM quote_lines
    WHERE item_id IS NOT NULL AND unit_price > 0
    WINDOW item AS (PARTITION BY item_id)
)
WHERE priced_rows >= 5 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
