WITH detail AS (
    SELECT branch_code, count(*) AS n, sum(open_value) AS total FROM $open_order_detail GROUP BY ALL
), taker AS (
    SELECT branch_code, count(*) AS n, sum(open_value) AS total FROM $orders_by_taker GROUP BY ALL
), buyer AS (
    SELECT branch_code, count(*) AS n, sum(open_value) AS total
    FROM $orders_by_customer
    GROUP BY ALL
)
SELECT branch_code,
       coalesce(detail.n, 0) AS detail_rows,
       coalesce(detail.total, 0)::DECIMAL(28,4) AS detail_value,
       coalesce(taker.n, 0) AS taker_rows, coalesce(taker.total, 0)::BIGINT AS taker_value,
       coalesce(buyer.n, 0) AS customer_rows, coalesce(buyer.total, 0)::BIGINT AS customer_value
FROM $branch_list
LEFT JOIN detail USING (branch_code)
LEFT JOIN taker USING (branch_code)
LEFT JOIN buyer USING (branch_code)
