WITH amounts(figure, location_id, amount) AS (
    SELECT 'quote_value', location_id, open_value::DECIMAL(38,8) FROM quote_lines
    UNION ALL
    SELECT 'order_value', location_id, open_value FROM open_order_lines
    UNION ALL
    SELECT 'rma_value', location_id, open_line_value FROM rma_lines WHERE qty_open > 0
    UNION ALL
    SELECT 'stock_value', location_id, qty_on_hand::DECIMAL(19,4) * moving_average_cost
    FROM item_locations
    UNION ALL
    SELECT 'stuck_transfers', to_location_id, 1
    FROM transfers SEMI JOIN $stuck_transfers USING (transfer_no)
    UNION ALL
    SELECT 'open_returns', location_id, 1
    FROM return_headers
    WHERE inventory_return_hdr_uid IN (
        SELECT inventory_return_hdr_uid FROM return_lines l
        WHERE l.row_status_flag NOT IN (974, 975, 976)
    )
)
SELECT branch_code, round_even(coalesce(COLUMNS(* EXCLUDE (branch_code)), 0), 0)::BIGINT
FROM (
    PIVOT (FROM address_book LEFT JOIN amounts ON location_id = address_id)
    ON figure IN (
        'quote_value', 'order_value', 'rma_value', 'stock_value', 'stuck_transfers', 'open_returns'
    )
    USING sum(amount)
    GROUP BY branch_code
)
WHERE branch_code IS NOT NULL
