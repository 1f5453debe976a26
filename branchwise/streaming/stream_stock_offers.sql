SELECT item_id, location_id, supplier_part_no, location_name, qty_available, highest_cost,
       offer_price
FROM $stock_priced
WHERE eligible = 'Y'
