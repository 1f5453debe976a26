SELECT item_id, item_desc, qty_available, supplier_name, offer_price, location_name
FROM $stock_priced
WHERE eligible = 'Y'
