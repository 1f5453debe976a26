SELECT 'open_rmas' AS table_name, count(*) AS row_count, 'RMA_report' AS run_label FROM $open_rmas
UNION ALL
SELECT 'rmas_by_year', count(*), 'RMA_report' FROM $rmas_by_year
