WITH underway AS (
    SELECT transfer_no, from_location_id, to_location_id, carrier_id,
           floor(epoch(TIMESTAMP '2025-06-25 12:00:00' - shipping_date) / 3600)::BIGINT
               AS hours_underway
    FROM $unfinished_transfers
    WHERE received_date IS NULL
), comparable AS (
    SELECT u.*, t.hours,
           CASE WHEN t.from_location_id = u.from_location_id AND t.to_location_id = u.to_location_id
                THEN if(t.carrier_id = u.carrier_id, 'carrier', 'lane') ELSE 'overall'
           END AS standard
    FROM underway u, $timed_transfers t
    -- The three names happen to sort from the closest standard to the loosest.
    QUALIFY standard = min(standard) OVER (PARTITION BY u.transfer_no)
)
SELECT transfer_no, from_location_id, to_location_id, carrier_id, hours_underway,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours,
       standard, count(*) AS history_count
FROM comparable
GROUP BY ALL
HAVING hours_underway > p90_hours
