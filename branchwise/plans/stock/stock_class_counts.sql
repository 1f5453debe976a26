SELECT location_id, sellable_class || '-' || coalesce(stockable, 'None') AS class_text,
       count(*) AS row_count
FROM $sited_stock
GROUP BY ALL
