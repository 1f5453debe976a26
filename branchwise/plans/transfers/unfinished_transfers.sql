SELECT * FROM transfers WHERE delete_flag <> 'Y' AND complete_flag <> 'Y'
