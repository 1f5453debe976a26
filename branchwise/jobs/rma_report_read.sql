SELECT * FROM $rmas_by_year
