WITH monthly AS (
    SELECT item_id, date_diff('month', DATE '2020-12-01', order_date) AS x, sum(qty_ordered) AS y
    FROM quote_lines
    WHERE item_id IS NOT NULL AND qty_ordered > 0
      AND order_date >= '2021-01-01' AND order_date < '2025-06-01'
    GROUP BY ALL
), fitted AS (
    SELECT item_id, sum(y) AS total_qty, count(y) AS active_months,
           regr_slope(coalesce(y, 0), x) AS b, regr_intercept(coalesce(y, 0), x) AS a
    FROM (SELECT DISTINCT item_id, unnest(range(1, 54)) AS x FROM monthly)
    LEFT JOIN monthly USING (item_id, x)
    GROUP BY item_id
)
SELECT item_id, total_qty::DECIMAL(28,4) AS total_qty, active_months::INT AS active_months,
       round(b, 6) AS slope, round(a, 6) AS intercept,
       round(greatest(a + 54 * b, 0), 6) AS forecast_qty
FROM fitted
