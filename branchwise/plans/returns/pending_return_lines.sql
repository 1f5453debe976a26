SELECT * FROM return_lines WHERE row_status_flag NOT IN (974, 975, 976)
