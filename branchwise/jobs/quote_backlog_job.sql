WITH detail AS (
    SELECT branch_code, count(*) AS n, sum(open_value) AS total FROM $quote_detail GROUP BY ALL
), summary AS (
    SELECT branch_code, count(*) AS n, sum(open_value) AS total FROM $quote_summary GROUP BY ALL
)
SELECT branch_code,
       coalesce(detail.n, 0) AS detail_rows,
       coalesce(detail.total, 0)::DECIMAL(28,4) AS detail_value,
       coalesce(summary.n, 0) AS summary_rows,
       coalesce(summary.total, 0)::DECIMAL(28,4) AS summary_value
FROM $branch_list
LEFT JOIN detail USING (branch_code)
LEFT JOIN summary USING (branch_code)
