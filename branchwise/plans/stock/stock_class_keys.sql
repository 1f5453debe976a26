SELECT item_id, location_id, sellable_class || '-' || stockable AS class_key FROM $sited_stock
