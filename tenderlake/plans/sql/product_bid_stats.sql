g AS (SELECT product_code, COUNT(*) AS bids, COUNT(DISTINCT (tender_id, line_no)) AS lines,
             COUNT(DISTINCT supplier_id) AS bidders FROM bid_lines GROUP BY product_code),
r AS (SELECT *, row_number() OVER (ORDER BY bids DESC, product_code ASC NULLS LAST)::INTEGER AS rank
      FROM g)
SELECT r.product_code, LEFT(COALESCE(p.description, r.product_code), 40) AS label, p.segment,
       r.bids, r.lines, r.bidders, r.rank
FROM r LEFT JOIN products p ON p.product_id = TRY_CAST(
    CASE WHEN regexp_full_match(SUBSTRING(TRIM(r.product_code), 1, 16), '[0-9]{16}')
         THEN SUBSTRING(TRIM(r.product_code), 1, 16) END AS BIGINT)
WHERE r.rank <= 20
