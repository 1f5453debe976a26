SELECT b.* EXCLUDE (winner), coalesce(site_name, 'NULL') AS location_name,
       CASE WHEN winner IS NULL THEN highest_cost::DOUBLE / 0.9
            WHEN formula = 'mac_times' THEN highest_mac::DOUBLE * amount
            WHEN formula = 'flat' THEN amount
            WHEN formula = 'cost_over' THEN highest_cost::DOUBLE / nullif(amount, 0)
       END AS offer_price,
       if(sellable, 'SELLABLE STOCK', 'NO') AS sellable_class,
       sellable_class || '-' || coalesce(stockable, 'None') AS class_text,
       offer_price - moving_average_cost AS margin,
       sellable_class || '-' || stockable AS class_key,
       if(class_key = 'SELLABLE STOCK-N', 'Y', 'N') AS eligible,
       margin / nullif(offer_price, 0) AS margin_ratio
FROM $ruled_stock b
LEFT JOIN price_rules ON rule_no = winner
LEFT JOIN address_book ON address_id = location_id
WHERE location_name <> 'NURROWEN'
