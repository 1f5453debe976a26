WITH RECURSIVE lanes AS (
    SELECT from_location_id, to_location_id, quantile_disc(hours, 0.5) AS direct_hours
    FROM $timed_transfers
    WHERE from_location_id <> to_location_id
    GROUP BY ALL
    HAVING count(*) >= 3
), walks AS (
    -- The fastest walk between two locations for each number of legs.
    SELECT from_location_id, to_location_id, direct_hours AS route_hours, 1 AS legs FROM lanes
    UNION ALL
    SELECT w.from_location_id, l.to_location_id, min(w.route_hours + l.direct_hours), w.legs + 1
    FROM walks w JOIN lanes l ON l.from_location_id = w.to_location_id
    WHERE w.legs < (SELECT count(DISTINCT from_location_id) FROM lanes)
    GROUP BY w.from_location_id, l.to_location_id, w.legs
)
SELECT *
FROM walks LEFT JOIN lanes USING (from_location_id, to_location_id)
WHERE from_location_id <> to_location_id
QUALIFY row_number() OVER (
    PARTITION BY from_location_id, to_location_id ORDER BY route_hours, legs
) = 1
