WITH checked(check_name, has_null, matches) AS (
    SELECT 'transfer_from', from_location_id IS NULL,
           (SELECT count(*) FROM address_book WHERE address_id = from_location_id)
    FROM transfers
    UNION ALL
    SELECT 'transfer_to', to_location_id IS NULL,
           (SELECT count(*) FROM address_book WHERE address_id = to_location_id)
    FROM transfers
    UNION ALL
    SELECT 'return_header', false,
           (SELECT count(*) FROM return_headers h
            WHERE h.inventory_return_hdr_uid = l.inventory_return_hdr_uid)
    FROM return_lines l
    UNION ALL
    SELECT 'return_stock', l.inv_mast_uid IS NULL OR h.location_id IS NULL,
           (SELECT count(*) FROM item_locations s
            WHERE s.inv_mast_uid = l.inv_mast_uid AND s.location_id = h.location_id)
    FROM return_lines l JOIN return_headers h USING (inventory_return_hdr_uid)
    UNION ALL
    SELECT 'stock_supplier', primary_supplier_id IS NULL,
           (SELECT count(*) FROM address_book WHERE address_id = primary_supplier_id)
    FROM item_locations
    UNION ALL
    SELECT 'stock_part', primary_supplier_id IS NULL,
           (SELECT count(*) FROM item_suppliers p
            WHERE p.inv_mast_uid = s.inv_mast_uid AND p.supplier_id = s.primary_supplier_id)
    FROM item_locations s
)
SELECT check_name, count(matches) AS row_count, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (matches = 0 AND NOT has_null) AS orphan_rows,
       count(*) FILTER (matches = 1) AS single_rows, count(*) FILTER (matches > 1) AS multiple_rows
FROM unnest([
    'transfer_from', 'transfer_to', 'return_header', 'return_stock', 'stock_supplier', 'stock_part'
]) AS checks(check_name)
LEFT JOIN checked USING (check_name)
GROUP BY check_name
