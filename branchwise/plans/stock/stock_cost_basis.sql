SELECT item_id, location_id,
       (qty_on_hand - qty_allocated - qty_backordered)::DECIMAL(20,4) AS qty_available,
       primary_supplier_id, item_desc, address_name AS supplier_name, supplier_part_no,
       standard_cost, moving_average_cost, stockable, highest_std_cost, highest_mac,
       if(highest_std_cost > highest_mac, highest_std_cost, highest_mac) AS highest_cost
FROM item_locations s
JOIN $item_cost_stats USING (item_id)
JOIN address_book ON address_id = primary_supplier_id AND NOT stock_excluded
JOIN item_suppliers p ON p.inv_mast_uid = s.inv_mast_uid AND p.supplier_id = primary_supplier_id
WHERE qty_on_hand <> 0 AND item_id <> 'QXA-W7730'
  AND location_id NOT IN (SELECT address_id FROM address_book WHERE stock_excluded)
