SELECT transfer_no, from_name, to_name, shipped_flag, transfer_tracking_no,
       days_since_created::BIGINT AS days_since_created
FROM $stuck_transfers
WHERE from_name IS NOT NULL AND to_name IS NOT NULL
