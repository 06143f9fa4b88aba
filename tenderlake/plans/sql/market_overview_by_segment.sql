sc AS (
    SELECT *, SUBSTRING(TRIM(product_code), 1, 2)::INTEGER AS segment FROM tender_lines
    WHERE regexp_full_match(SUBSTRING(TRIM(product_code), 1, 16), '[0-9]{16}')
      AND published_on >= (SELECT MAX(published_on) FROM tender_lines) - INTERVAL 12 MONTH),
segs AS (SELECT DISTINCT segment FROM sc),
b AS (SELECT s.segment, x.* FROM bid_lines x JOIN sc s
      ON s.tender_id = x.tender_id AND s.line_no = x.line_no),
a AS (SELECT s.segment, s.est_unit_price, s.published_on, x.* FROM award_lines x JOIN sc s
      ON s.tender_id = x.tender_id AND s.line_no = x.line_no)
SELECT g.segment,
       (SELECT COUNT(DISTINCT tender_id) FROM sc WHERE sc.segment = g.segment) AS tenders,
       (SELECT SUM(award_amount) FROM a WHERE a.segment = g.segment) AS awarded_amount,
       (SELECT COUNT(DISTINCT supplier_id) FROM b WHERE b.segment = g.segment) AS bidders,
       (SELECT COUNT(*) / NULLIF(COUNT(DISTINCT (tender_id, line_no)), 0) FROM b
         WHERE b.segment = g.segment) AS bids_per_line,
       (SELECT MEDIAN(award_unit_price / est_unit_price) FROM a WHERE a.segment = g.segment
          AND est_unit_price > 0 AND award_unit_price > 0) AS median_award_ratio,
       (SELECT MEDIAN((awarded_on - published_on)::DOUBLE) FROM a WHERE a.segment = g.segment
          AND awarded_on - published_on >= 0) AS median_days
FROM segs g
