SELECT DISTINCT branch_code FROM address_book WHERE branch_code IS NOT NULL
