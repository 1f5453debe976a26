SELECT *, (
    SELECT min(rule_no) FROM price_rules r
    WHERE r.supplier_part_no = b.supplier_part_no OR r.supplier_id = b.primary_supplier_id
) AS winner
FROM $stock_cost_basis b
