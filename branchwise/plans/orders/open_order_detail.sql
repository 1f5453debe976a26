SELECT a.branch_code,
       o.* EXCLUDE (parsed, date_text)
           REPLACE (coalesce(job_name, 'Not available (blank)') AS job_name)
FROM $dated_orders o JOIN address_book a ON a.address_id = o.location_id
WHERE a.branch_code IS NOT NULL
