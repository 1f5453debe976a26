SELECT from_name, to_name, count(received_date) AS received_count
FROM $open_transfers
WHERE from_name IS NOT NULL AND to_name IS NOT NULL
GROUP BY ALL
