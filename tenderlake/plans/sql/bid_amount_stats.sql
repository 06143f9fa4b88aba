SELECT MIN(bid_amount) AS min_amount, MAX(bid_amount) AS max_amount,
       AVG(bid_amount) AS mean_amount, MEDIAN(bid_amount) AS median_amount FROM bid_lines
