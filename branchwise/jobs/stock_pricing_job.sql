WITH stages(table_name, row_count, item_count, quantity, price) AS (
    SELECT 'stock_cost_basis', count(*), count(DISTINCT item_id), sum(qty_available), 0::DOUBLE
    FROM $stock_cost_basis
    UNION ALL
    SELECT 'stock_priced', count(*), count(DISTINCT item_id), sum(qty_available), sum(offer_price)
    FROM $stock_priced
    UNION ALL
    SELECT 'stock_offer_list', count(*), count(DISTINCT item_id), sum(qty_available),
           sum(offer_price)
    FROM $stock_offer_list
)
SELECT table_name, row_count, item_count, coalesce(quantity, 0)::DECIMAL(28,4) AS qty_total,
       coalesce(price, 0) AS price_total, 'Stock_reports_25_Jun_2025' AS run_label
FROM stages
