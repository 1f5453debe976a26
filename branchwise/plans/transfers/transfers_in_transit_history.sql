SELECT report_date, to_location_id, count(*) AS in_transit,
       count(*) FILTER (report_date - transfer_date::DATE >= 7) AS overdue,
       max(report_date - shipping_date::DATE)::INT AS longest_days
FROM (
    SELECT unnest(generate_series(DATE '2021-01-06', DATE '2025-06-25', INTERVAL 7 DAY))::DATE
        AS report_date
)
JOIN transfers ON shipping_date::DATE <= report_date
WHERE delete_flag <> 'Y' AND to_location_id IS NOT NULL
  AND (received_date IS NULL OR received_date::DATE > report_date)
GROUP BY ALL
