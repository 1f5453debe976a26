WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS quotes
    FROM (SELECT DISTINCT order_no, item_id FROM quote_lines WHERE item_id IS NOT NULL)
), pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_quotes,
           a.quotes AS a_quotes, b.quotes AS b_quotes
    FROM held a JOIN held b ON a.order_no = b.order_no AND a.item_id < b.item_id
    GROUP BY ALL
)
SELECT *, pair_quotes / a_quotes AS confidence,
       pair_quotes * (SELECT count(DISTINCT order_no) FROM held) / (a_quotes * b_quotes) AS lift
FROM pairs
WHERE pair_quotes >= 5
