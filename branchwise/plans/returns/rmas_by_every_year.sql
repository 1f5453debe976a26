SELECT sales_location_name,
       coalesce(COLUMNS('(\d+)_rmas'), 0)::BIGINT AS "rma_count_\1",
       round_even(coalesce(COLUMNS('(\d+)_amount'), 0), 0)::BIGINT AS "open_line_value_\1"
FROM (
    PIVOT (FROM $open_rmas WHERE order_year IS NOT NULL AND sales_location_name IS NOT NULL)
    ON order_year
    USING count(DISTINCT rma_number) AS rmas, sum(open_line_value) AS amount
    GROUP BY sales_location_name
)
