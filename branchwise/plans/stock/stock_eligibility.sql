SELECT item_id, location_id, sellable_class, stockable,
       if(sellable_class || '-' || stockable = 'SELLABLE STOCK-N', 'Y', 'N') AS eligible
FROM $sited_stock
