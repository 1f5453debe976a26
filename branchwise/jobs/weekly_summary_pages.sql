WITH printed_rows AS (
    SELECT 'logistics' AS page, 1 AS section_no, 'transfers_in_transit' AS table_name,
           row_number() OVER (ORDER BY transfer_no) AS row_no, to_json(t) AS cells
    FROM $transfers_in_transit t
    UNION ALL
    SELECT 'logistics' AS page, 2 AS section_no, 'transfers_partial' AS table_name,
           row_number() OVER (ORDER BY transfer_no) AS row_no, to_json(t) AS cells
    FROM (SELECT * EXCLUDE (received_count) FROM $transfers_partial) t
    UNION ALL
    SELECT 'logistics' AS page, 3 AS section_no, 'rmas_by_year' AS table_name,
           row_number() OVER (ORDER BY sales_location_name) AS row_no, to_json(t) AS cells
    FROM $rmas_by_year t
    UNION ALL
    SELECT 'logistics' AS page, 4 AS section_no, 'returns_by_year' AS table_name,
           row_number() OVER (ORDER BY location_name) AS row_no, to_json(t) AS cells
    FROM $returns_by_year t
    UNION ALL
    SELECT 'sales' AS page, 1 AS section_no, 'order_aging' AS table_name,
           row_number() OVER (ORDER BY sales_location, youngest) AS row_no, to_json(t) AS cells
    FROM $order_aging t JOIN $age_ranges USING (day_range)
    UNION ALL
    SELECT 'sales' AS page, 2 AS section_no, 'quote_aging' AS table_name,
           row_number() OVER (ORDER BY sales_location, youngest) AS row_no, to_json(t) AS cells
    FROM $quote_aging t JOIN $age_ranges USING (day_range)
), printed_cells AS (
    SELECT *, generate_subscripts(json_keys(cells), 1)::INT AS column_no,
           unnest(json_keys(cells)) AS column_name
    FROM printed_rows
)
SELECT page, section_no, table_name, row_no, column_no, column_name,
       CASE WHEN column_name SIMILAR TO 'open_value|open_line_value_.*|l_unit_price_.*'
            THEN format('{:,}', (cells ->> column_name)::BIGINT) ELSE cells ->> column_name
       END AS cell_text,
       if(page = 'sales', 'Wednesday_OrdersnQuotes', 'Wednesday') || '_report_25_Jun_2025' AS run_label
FROM printed_cells
