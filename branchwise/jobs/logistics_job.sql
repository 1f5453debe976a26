WITH amounts(table_name, amount) AS (
    SELECT 'open_transfers', days_since_created FROM $open_transfers
    UNION ALL
    SELECT 'transfers_in_transit', days_since_created FROM $transfers_in_transit
    UNION ALL
    SELECT 'transfers_partial', received_count FROM $transfers_partial
    UNION ALL
    SELECT 'open_rmas', open_line_value FROM $open_rmas
    UNION ALL
    SELECT 'rmas_by_year', list_sum([*COLUMNS('^open_line_value_')]) FROM $rmas_by_year
    UNION ALL
    SELECT 'unshipped_returns', l_unit_price FROM $unshipped_returns
    UNION ALL
    SELECT 'returns_by_year', list_sum([*COLUMNS('^l_unit_price_')]) FROM $returns_by_year
)
SELECT table_name, count(amounts.table_name) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28,4) AS control_total,
       'Wednesday_report_25_Jun_2025' AS run_label
FROM unnest([
    'open_transfers', 'transfers_in_transit', 'transfers_partial', 'open_rmas', 'rmas_by_year',
    'unshipped_returns', 'returns_by_year'
]) AS published(table_name)
LEFT JOIN amounts USING (table_name)
GROUP BY table_name
