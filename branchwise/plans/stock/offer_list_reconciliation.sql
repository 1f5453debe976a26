WITH counted AS (
    SELECT *, (SELECT count(*) FROM item_suppliers n
               WHERE n.inv_mast_uid = s.inv_mast_uid AND n.supplier_id = s.primary_supplier_id) AS listed
    FROM item_locations s
)
SELECT inv_mast_uid, location_id, item_id,
       CASE WHEN coalesce(qty_on_hand, 0) = 0 THEN 'no_stock'
            WHEN item_id = 'QXA-W7730' THEN 'excluded_item'
            WHEN site.stock_excluded THEN 'excluded_location'
            WHEN supplier.address_id IS NULL THEN 'unknown_supplier'
            WHEN supplier.stock_excluded THEN 'excluded_supplier'
            WHEN listed = 0 THEN 'not_listed'
            WHEN site.site_name = 'NURROWEN' THEN 'withheld_site'
            WHEN site.sellable IS NOT TRUE THEN 'not_sellable'
            WHEN stockable IS DISTINCT FROM 'N' THEN 'stocked'
            ELSE 'offered' END AS outcome,
       if(outcome = 'offered', listed, 0) AS offer_rows,
       (qty_on_hand::DECIMAL(19,4) * moving_average_cost)::DECIMAL(37,8) AS stock_value
FROM counted
LEFT JOIN address_book site ON site.address_id = location_id
LEFT JOIN address_book supplier ON supplier.address_id = primary_supplier_id
