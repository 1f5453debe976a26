SELECT item_id, location_id, supplier_part_no, eligible, margin,
       CASE WHEN eligible = 'Y' THEN 'yes' WHEN round(margin, 8) < 10 THEN 'no' ELSE 'yes' END
           AS final_check
FROM $stock_priced
