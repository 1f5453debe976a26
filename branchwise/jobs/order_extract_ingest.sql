SELECT order_no, line_no, location_id, date_text AS order_date, open_value,
       concat_ws(
           ',',
           CASE WHEN address_id IS NULL THEN 'unknown_location' END,
           CASE WHEN coalesce(date_text, '') = '' THEN 'missing_date'
                WHEN o.order_date IS NULL THEN 'bad_date' END,
           CASE WHEN open_value IS NULL THEN 'missing_value' END
       ) AS reasons
FROM $dated_orders o LEFT JOIN address_book ON address_id = location_id
WHERE reasons <> ''
