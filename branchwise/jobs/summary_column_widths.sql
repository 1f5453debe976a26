WITH cells AS (
    SELECT 'transfers_in_transit' AS table_name, NULL::VARCHAR AS branch_code, column_name, cell
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM range(1) LEFT JOIN $transfers_in_transit t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transfers_partial' AS table_name, NULL::VARCHAR AS branch_code, column_name, cell
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM range(1) LEFT JOIN $transfers_partial t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rmas_by_year' AS table_name, NULL::VARCHAR AS branch_code, column_name, cell
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM range(1) LEFT JOIN $rmas_by_year t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'returns_by_year' AS table_name, NULL::VARCHAR AS branch_code, column_name, cell
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM range(1) LEFT JOIN $returns_by_year t ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'quote_summary' AS table_name, branch_code, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (FROM $branch_list LEFT JOIN $quote_summary USING (branch_code)))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (branch_code))))
    UNION ALL
    SELECT 'orders_by_taker' AS table_name, branch_code, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (FROM $branch_list LEFT JOIN $orders_by_taker USING (branch_code)))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (branch_code))))
    UNION ALL
    SELECT 'orders_by_customer' AS table_name, branch_code, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (FROM $branch_list LEFT JOIN $orders_by_customer USING (branch_code)))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (branch_code))))
)
-- A zero is shorter than any of these headings, so it need not be skipped.
SELECT table_name, branch_code, column_name,
       (2 + greatest(length(column_name),
                     max(length(if(column_name = 'order_date', cell[:19], cell)))))::INT AS width
FROM cells
GROUP BY table_name, branch_code, column_name
