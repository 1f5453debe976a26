SELECT branch_code, week_start, count(*) AS row_count, count(DISTINCT order_no) AS quote_count,
       coalesce(sum(extended_price), 0)::DECIMAL(28,4) AS quoted_value,
       count(*) FILTER (date_booked >= week_start + INTERVAL 7 DAY) AS late_rows
FROM (
    SELECT *, order_date::DATE - ((isodow(order_date) + 4) % 7)::INT AS week_start
    FROM $quote_detail
    WHERE order_date IS NOT NULL
)
GROUP BY ALL
