priced AS (SELECT tender_id, line_no, supplier_id, bid_unit_price AS price FROM scope_bids
           WHERE bid_unit_price > 0),
ranked AS (
    SELECT p.*, 1 + (SELECT COUNT(*) FROM priced q WHERE q.tender_id = p.tender_id
                       AND q.line_no = p.line_no AND q.price < p.price) AS r,
           (SELECT COUNT(*) FROM priced q WHERE q.tender_id = p.tender_id
               AND q.line_no = p.line_no) AS n
    FROM priced p),
counted AS (
    SELECT LEAST(r, 4)::INTEGER AS position FROM ranked x
    WHERE n >= 2 AND EXISTS (SELECT 1 FROM award_lines a WHERE a.tender_id = x.tender_id
                             AND a.line_no = x.line_no AND a.supplier_id = x.supplier_id)),
g AS (SELECT position, COUNT(*) AS bids FROM counted GROUP BY position)
SELECT position, bids, bids / (SELECT SUM(bids) FROM g) AS share FROM g
