c AS (SELECT COUNT(*) AS total_lines,
             COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bid_lines b
                 WHERE b.tender_id = t.tender_id AND b.line_no = t.line_no)) AS without_bids
      FROM tender_lines t)
SELECT total_lines, without_bids,
       ROUND(100 * without_bids::DECIMAL(38, 10) / NULLIF(total_lines, 0), 1)::DOUBLE
           AS pct_without_bids FROM c
