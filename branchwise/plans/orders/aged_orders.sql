SELECT *
FROM (
    SELECT *, floor(epoch(TIMESTAMP '2025-06-25 12:00:00' - order_date) / 86400)::INT AS age
    FROM $open_order_detail
)
LEFT JOIN $age_ranges ON age BETWEEN youngest AND oldest
