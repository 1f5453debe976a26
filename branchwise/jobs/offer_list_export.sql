SELECT * FROM $stock_offer_list
