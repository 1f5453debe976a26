WITH returned AS (
    SELECT return_number::VARCHAR AS document_no, line_number,
           coalesce(sum(extended_price), 0)::DECIMAL(28,4) AS return_value
    FROM return_lines JOIN return_headers USING (inventory_return_hdr_uid)
    GROUP BY ALL
), ledger AS (
    SELECT unvouched_document_no AS document_no, line_number,
           coalesce(sum(extended_cost_home), 0)::DECIMAL(28,4) AS unvouched_value
    FROM unvouched_lines
    WHERE unvouched_document_no IS NOT NULL AND line_number IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN return_value = unvouched_value THEN 'equal'
               WHEN return_value <> unvouched_value THEN 'differs'
               WHEN return_value IS NULL THEN 'ledger_only'
               ELSE 'return_only' END AS outcome
FROM returned FULL JOIN ledger USING (document_no, line_number)
