WITH quotes AS (
    SELECT branch_code, date_trunc('month', min(order_date))::DATE AS month_start,
           bool_or(completed = 'Y') AS won, bool_or(cancel_flag = 'Y') AS lost,
           sum(extended_price) AS worth
    FROM $quote_detail
    GROUP BY branch_code, order_no
)
SELECT branch_code, month_start, count(*) AS quote_count,
       count(*) FILTER (won OR lost) AS decided_count, count(*) FILTER (won) AS won_count,
       won_count / nullif(decided_count, 0) AS win_rate,
       round_even(coalesce(sum(worth) FILTER (won), 0), 0)::BIGINT AS won_value
FROM quotes
WHERE month_start IS NOT NULL
GROUP BY branch_code, month_start
