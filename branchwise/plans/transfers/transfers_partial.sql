SELECT transfer_no, from_name, to_name, 1::BIGINT AS received_count
FROM $stuck_transfers
WHERE from_name IS NOT NULL AND to_name IS NOT NULL AND received_date IS NOT NULL
