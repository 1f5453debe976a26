SELECT item_id, location_id, offer_price, moving_average_cost, margin, margin_ratio
FROM $stock_priced
