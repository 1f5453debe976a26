SELECT item_id, highest_std_cost, highest_mac,
       if(highest_std_cost > highest_mac, highest_std_cost, highest_mac) AS highest_cost
FROM $item_cost_stats
