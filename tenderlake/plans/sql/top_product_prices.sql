e AS (SELECT product_code, COUNT(DISTINCT tender_id) AS tenders, MEDIAN(est_unit_price) AS estimated
      FROM scope WHERE est_unit_price > 0 GROUP BY product_code),
o AS (SELECT s.product_code, MEDIAN(b.bid_unit_price) AS offered FROM bid_lines b
      JOIN scope s ON s.tender_id = b.tender_id AND s.line_no = b.line_no
      WHERE b.bid_unit_price > 0 GROUP BY s.product_code),
a AS (SELECT s.product_code, MEDIAN(x.award_unit_price) AS awarded FROM award_lines x
      JOIN scope s ON s.tender_id = x.tender_id AND s.line_no = x.line_no
      WHERE x.award_unit_price > 0 GROUP BY s.product_code)
SELECT e.product_code,
       LEFT(COALESCE(p.description, e.product_code), 40) AS label,
       e.tenders, e.estimated, o.offered, a.awarded, a.awarded / e.estimated AS ratio
FROM e
LEFT JOIN products p ON p.product_id = TRY_CAST(
    CASE WHEN regexp_full_match(SUBSTRING(TRIM(e.product_code), 1, 16), '[0-9]{16}')
         THEN SUBSTRING(TRIM(e.product_code), 1, 16) END AS BIGINT)
LEFT JOIN o ON o.product_code = e.product_code
LEFT JOIN a ON a.product_code = e.product_code
WHERE e.tenders >= 1
ORDER BY e.tenders DESC, e.product_code LIMIT 15
