t AS (SELECT DISTINCT tender_id, strftime(published_on, '%Y-%m') AS month FROM tender_lines),
g AS (SELECT month, COUNT(DISTINCT tender_id) AS tenders,
             COUNT(DISTINCT tender_id) FILTER (WHERE tender_id IN (SELECT tender_id FROM bid_lines))
                 AS with_bids
      FROM t GROUP BY month)
SELECT month, tenders, with_bids, with_bids / tenders AS coverage,
       (SELECT SUM(with_bids) FROM g) / (SELECT SUM(tenders) FROM g) AS overall FROM g
