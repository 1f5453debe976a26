SELECT shipping_date, received_date, transfer_no FROM $unfinished_transfers ORDER BY ALL NULLS FIRST
