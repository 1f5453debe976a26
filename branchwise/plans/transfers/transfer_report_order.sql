SELECT transfer_no, shipping_date, received_date,
       row_number() OVER (
           ORDER BY shipping_date NULLS FIRST, received_date NULLS FIRST, transfer_no
       ) AS row_no
FROM $open_transfers
