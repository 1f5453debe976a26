WITH cleaned AS (
    SELECT DISTINCT customer_id, ship2_zip,
           translate(
               customer_name,
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ ,.' || chr(160),
               'abcdefghijklmnopqrstuvwxyz'
           ) AS name
    FROM quote_lines
    WHERE ship2_zip <> '' AND name <> ''
), pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS one, b.name AS other,
           array_to_string(list_distinct(string_split(one || other, '')), '') AS letters,
           -- DuckDB's levenshtein counts bytes, so each code point is given a one-byte stand-in.
           array_to_string([chr(i::INT) FOR i IN generate_series(1, length(letters))], '') AS codes
    FROM cleaned a JOIN cleaned b ON a.ship2_zip = b.ship2_zip AND a.customer_id < b.customer_id
)
SELECT customer_a, customer_b,
       min(levenshtein(translate(one, letters, codes), translate(other, letters, codes)))::INT
           AS distance
FROM pairs
GROUP BY ALL
HAVING distance <= 2
