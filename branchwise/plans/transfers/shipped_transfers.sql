SELECT * FROM $unfinished_transfers WHERE shipped_flag = 'Y'
