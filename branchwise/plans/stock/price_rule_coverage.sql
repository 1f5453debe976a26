SELECT rule_no, count(item_id) AS matched_rows, count(*) FILTER (winner = rule_no) AS won_rows,
       count(DISTINCT item_id) FILTER (winner = rule_no) AS won_items,
       min(winner) FILTER (winner <> rule_no) AS hidden_by
FROM price_rules r
LEFT JOIN $ruled_stock b
  ON r.supplier_part_no = b.supplier_part_no OR r.supplier_id = b.primary_supplier_id
GROUP BY rule_no
