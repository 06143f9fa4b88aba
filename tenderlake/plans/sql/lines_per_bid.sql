g AS (SELECT bid_id, COUNT(*) AS n FROM bid_lines GROUP BY bid_id)
SELECT MIN(n) AS min_lines, MAX(n) AS max_lines, AVG(n) AS mean_lines, COUNT(*) AS bids FROM g
