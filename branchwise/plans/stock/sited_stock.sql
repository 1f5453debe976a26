SELECT s.*, coalesce(site_name, 'NULL') AS location_name,
       if(sellable, 'SELLABLE STOCK', 'NO') AS sellable_class
FROM item_locations s LEFT JOIN address_book ON address_id = location_id
