SELECT transfer_no, COLUMNS('date')::DATE FROM transfers
