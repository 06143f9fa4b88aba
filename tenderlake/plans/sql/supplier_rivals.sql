present AS (
    SELECT tender_id, line_no, supplier_id, MIN(bid_unit_price) FILTER (WHERE bid_unit_price > 0) AS price,
           EXISTS (SELECT 1 FROM award_lines a WHERE a.tender_id = b.tender_id AND a.line_no = b.line_no
                                                 AND a.supplier_id = b.supplier_id) AS won
    FROM bid_lines b WHERE supplier_id IS NOT NULL GROUP BY tender_id, line_no, supplier_id)
SELECT a.supplier_id, b.supplier_id AS rival_id, COUNT(*) AS shared_lines,
       COUNT(*) FILTER (WHERE a.price < b.price) AS cheaper_lines,
       COUNT(*) FILTER (WHERE a.won) AS wins, COUNT(*) FILTER (WHERE b.won) AS rival_wins
FROM present a JOIN present b ON a.tender_id = b.tender_id AND a.line_no = b.line_no AND a.supplier_id <> b.supplier_id
GROUP BY a.supplier_id, b.supplier_id
