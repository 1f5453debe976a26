SELECT inventory_return_hdr_uid, line_number, unit_price AS l_unit_price,
       unit_quantity AS l_unit_quantity, extended_price
FROM return_lines
