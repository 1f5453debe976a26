SELECT location_name,
       coalesce(COLUMNS('(\d+)_headers'), 0)::BIGINT AS "return_count_\1",
       round_even(coalesce(COLUMNS('(\d+)_amount'), 0), 0)::BIGINT AS "l_unit_price_\1"
FROM (
    PIVOT (FROM $unshipped_returns WHERE created_year BETWEEN 2021 AND 2025)
    ON created_year IN (2021, 2022, 2023, 2024, 2025)
    USING count(DISTINCT inventory_return_hdr_uid) AS headers, sum(l_unit_price) AS amount
    GROUP BY location_name
)
WHERE location_name IS NOT NULL
