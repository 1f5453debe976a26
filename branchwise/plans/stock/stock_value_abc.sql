WITH items AS (
    SELECT item_id,
           round(sum(qty_on_hand::DECIMAL(19,4) * moving_average_cost), 2)::DECIMAL(28,2)
               AS stock_value
    FROM item_locations
    WHERE qty_on_hand > 0 AND moving_average_cost > 0
    GROUP BY item_id
    HAVING stock_value > 0
)
SELECT *, row_number() OVER ranking AS rank_no,
       (sum(stock_value) OVER ranking)::DECIMAL(28,2) AS running_value,
       CASE WHEN running_value - stock_value < 0.80 * sum(stock_value) OVER () THEN 'A'
            WHEN running_value - stock_value < 0.95 * sum(stock_value) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM items
WINDOW ranking AS (ORDER BY stock_value DESC, item_id)
