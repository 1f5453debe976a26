WITH balances AS (
    SELECT inv_mast_uid, location_id, qty_on_hand - qty_allocated - qty_backordered AS balance
    FROM item_locations JOIN address_book ON address_id = location_id AND NOT stock_excluded
), spans AS (
    SELECT *, sum(abs(balance)) OVER side AS ends_at, ends_at - abs(balance) AS starts_at
    FROM balances
    WINDOW side AS (
        PARTITION BY inv_mast_uid, sign(balance) ORDER BY abs(balance) DESC, location_id
    )
)
SELECT inv_mast_uid, g.location_id AS from_location_id, n.location_id AS to_location_id,
       (least(g.ends_at, n.ends_at) - greatest(g.starts_at, n.starts_at))::DECIMAL(28,4)
           AS qty_moved
FROM spans g JOIN spans n USING (inv_mast_uid)
WHERE g.balance > 0 AND n.balance < 0 AND qty_moved > 0
