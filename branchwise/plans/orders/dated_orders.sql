SELECT * REPLACE (
    CASE WHEN order_date IN (strftime(parsed, '%Y-%m-%d %H:%M:%S'), strftime(parsed, '%Y-%m-%d'))
          AND year(parsed) BETWEEN 1 AND 9999
         THEN parsed END AS order_date
), order_date AS date_text
FROM (SELECT *, try_cast(order_date AS TIMESTAMP) AS parsed FROM open_order_lines)
