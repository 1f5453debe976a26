SELECT * FROM $unfinished_transfers WHERE received_date IS NOT NULL
