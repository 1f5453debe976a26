SELECT sales_location_name, order_year, count(DISTINCT rma_number) AS rma_count
FROM $open_rmas
WHERE sales_location_name IS NOT NULL AND order_year IS NOT NULL
GROUP BY ALL
