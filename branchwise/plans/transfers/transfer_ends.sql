SELECT transfer_no, from_location_id,
       (SELECT address_name FROM address_book WHERE address_id = from_location_id) AS from_name,
       to_location_id,
       (SELECT address_name FROM address_book WHERE address_id = to_location_id) AS to_name
FROM transfers
