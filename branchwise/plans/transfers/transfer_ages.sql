SELECT transfer_no, transfer_date,
       (DATE '2025-06-25' - transfer_date::DATE)::INT AS days_since_created
FROM transfers
