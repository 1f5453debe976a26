SELECT branch_code, customer_name, created_by, date_trunc('month', order_date)::DATE AS month_start,
       count(DISTINCT order_no) FILTER (is_quote) AS quote_count,
       round_even(coalesce(sum(open_value) FILTER (is_quote), 0), 0)::BIGINT AS quote_value,
       count(DISTINCT order_no) FILTER (NOT is_quote) AS order_count,
       round_even(coalesce(sum(open_value) FILTER (NOT is_quote), 0), 0)::BIGINT AS order_value
FROM (
    SELECT true AS is_quote, * FROM $quote_detail
    UNION ALL BY NAME
    SELECT false AS is_quote, * FROM $open_order_detail
)
WHERE order_date IS NOT NULL AND customer_name IS NOT NULL AND created_by IS NOT NULL
GROUP BY ALL
