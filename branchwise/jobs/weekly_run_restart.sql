WITH this_week AS (
    FROM $logistics_job
), stuck_last_week AS (
    FROM $transfers_in_transit WHERE days_since_created - 7 >= 7
), last_week(table_name, row_count, total) AS (
    SELECT 'open_transfers', count(*), sum(days_since_created - 7) FROM $open_transfers
    UNION ALL
    SELECT 'transfers_in_transit', count(*), sum(days_since_created - 7) FROM stuck_last_week
    UNION ALL
    SELECT 'transfers_partial', count(*), count(*)
    FROM $transfers_partial SEMI JOIN stuck_last_week USING (transfer_no)
    UNION ALL
    SELECT table_name, row_count, control_total
    FROM this_week
    WHERE table_name NOT LIKE '%transfers%'
)
SELECT 'stopped' AS phase, table_name, row_count,
       coalesce(total, 0)::DECIMAL(28,4) AS control_total,
       'Wednesday_report_18_Jun_2025' AS run_label
FROM last_week
UNION ALL
SELECT 'restarted', * FROM this_week
