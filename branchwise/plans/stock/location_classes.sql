SELECT location_id, location_name, sellable_class, count(*) AS row_count
FROM $sited_stock
GROUP BY ALL
