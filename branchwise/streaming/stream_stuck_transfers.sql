SELECT transfer_no, if(received_date IS NULL, 'in_transit', 'partial') AS alert, from_name, to_name,
       transfer_tracking_no, days_since_created
FROM $stuck_transfers
