SELECT branch_code, order_no, line_no, open_value, days_open, day_range
FROM (
    SELECT *, floor(epoch(TIMESTAMP '2025-06-25 12:00:00' - order_date) / 86400)::INT AS days_open
    FROM $quote_detail
)
LEFT JOIN $age_ranges ON days_open BETWEEN youngest AND oldest
