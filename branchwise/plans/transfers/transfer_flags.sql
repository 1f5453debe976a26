SELECT transfer_no,
       if(COLUMNS(['shipped_flag', 'approved', 'complete_flag', 'delete_flag']) = 'Y', 'Y', 'N')
FROM transfers
