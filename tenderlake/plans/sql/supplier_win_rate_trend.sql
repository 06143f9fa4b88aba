w AS (SELECT DISTINCT tender_id, line_no, supplier_id FROM award_lines)
SELECT b.supplier_id, CAST(date_trunc('month', b.bid_on) AS DATE) AS month,
       COUNT(*) AS lines_bid,
       COUNT(w.supplier_id) AS lines_won,
       COUNT(w.supplier_id) / COUNT(*) AS win_rate
FROM bid_lines b
LEFT JOIN w ON w.tender_id = b.tender_id AND w.line_no = b.line_no AND w.supplier_id = b.supplier_id
GROUP BY 1, 2
