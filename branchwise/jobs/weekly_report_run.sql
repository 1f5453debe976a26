SELECT 'stock_cost_basis' AS table_name, 'stock_pricing' AS job_name, 1 AS run_order,
       count(*) AS row_count
FROM $stock_cost_basis
UNION ALL SELECT 'stock_priced', 'stock_pricing', 1, count(*) FROM $stock_priced
UNION ALL SELECT 'stock_offer_list', 'stock_pricing', 1, count(*) FROM $stock_offer_list
UNION ALL SELECT 'quote_detail', 'sales_backlog', 2, count(*) FROM $quote_detail
UNION ALL SELECT 'quote_summary', 'sales_backlog', 2, count(*) FROM $quote_summary
UNION ALL SELECT 'quote_aging', 'sales_backlog', 2, count(*) FROM $quote_aging
UNION ALL SELECT 'open_order_detail', 'sales_backlog', 2, count(*) FROM $open_order_detail
UNION ALL SELECT 'orders_by_taker', 'sales_backlog', 2, count(*) FROM $orders_by_taker
UNION ALL SELECT 'orders_by_customer', 'sales_backlog', 2, count(*) FROM $orders_by_customer
UNION ALL SELECT 'order_aging', 'sales_backlog', 2, count(*) FROM $order_aging
UNION ALL SELECT 'open_transfers', 'logistics', 3, count(*) FROM $open_transfers
UNION ALL SELECT 'transfers_in_transit', 'logistics', 3, count(*) FROM $transfers_in_transit
UNION ALL SELECT 'transfers_partial', 'logistics', 3, count(*) FROM $transfers_partial
UNION ALL SELECT 'open_rmas', 'logistics', 3, count(*) FROM $open_rmas
UNION ALL SELECT 'rmas_by_year', 'logistics', 3, count(*) FROM $rmas_by_year
UNION ALL SELECT 'unshipped_returns', 'logistics', 3, count(*) FROM $unshipped_returns
UNION ALL SELECT 'returns_by_year', 'logistics', 3, count(*) FROM $returns_by_year
