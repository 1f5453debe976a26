WITH rendered AS (
    SELECT branch_code, COLUMNS(* EXCLUDE (branch_code, order_month, order_year))::VARCHAR
    FROM $quote_detail
), cells AS (
    FROM rendered UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (branch_code))))
)
SELECT branch_code, column_name,
       (2 + greatest(length(column_name), max(CASE
           WHEN cell IS NULL THEN NULL
           WHEN column_type = 'TIMESTAMP' THEN 19
           WHEN column_type = 'VARCHAR' OR cell NOT IN ('0', '0.0000') THEN length(cell)
       END)))::INT AS width
FROM cells JOIN (DESCRIBE quote_lines) USING (column_name)
GROUP BY branch_code, column_name
