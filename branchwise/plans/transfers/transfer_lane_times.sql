SELECT from_location_id, to_location_id, carrier_id, count(*) AS transfer_count,
       list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
       list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours,
       max(hours) AS max_hours, count(*) FILTER (hours >= 168) AS week_or_more
FROM $timed_transfers
WHERE from_location_id IS NOT NULL AND to_location_id IS NOT NULL AND carrier_id IS NOT NULL
GROUP BY ALL
