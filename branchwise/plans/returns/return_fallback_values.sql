SELECT return_number, line_number, l.item_id, extended_price, qty_returned, qty_vouched,
       moving_average_cost,
       CASE WHEN extended_price = 0
            THEN round((qty_returned - qty_vouched)::DECIMAL(19,4) * moving_average_cost, 2)
            ELSE 0 END::DECIMAL(32,2) AS calc_ext_price
FROM $pending_return_lines l
JOIN return_headers USING (inventory_return_hdr_uid)
JOIN item_locations USING (inv_mast_uid, location_id)
