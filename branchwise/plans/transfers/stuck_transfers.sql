SELECT * FROM $open_transfers WHERE shipped_flag = 'Y' AND days_since_created >= 7
