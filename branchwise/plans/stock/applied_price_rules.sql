SELECT item_id, location_id, b.supplier_part_no, primary_supplier_id, rule_no,
       CASE WHEN winner IS NULL THEN highest_cost::DOUBLE / 0.9
            WHEN formula = 'mac_times' THEN highest_mac::DOUBLE * amount
            WHEN formula = 'flat' THEN amount
            WHEN formula = 'cost_over' THEN highest_cost::DOUBLE / nullif(amount, 0)
       END AS offer_price
FROM $ruled_stock b LEFT JOIN price_rules ON rule_no = winner
