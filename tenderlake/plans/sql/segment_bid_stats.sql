SELECT p.segment, COUNT(*) AS bids, COUNT(DISTINCT (b.tender_id, b.line_no)) AS lines,
       COUNT(DISTINCT b.supplier_id) AS bidders
FROM bid_lines b LEFT JOIN products p ON p.product_id = TRY_CAST(
    CASE WHEN regexp_full_match(SUBSTRING(TRIM(b.product_code), 1, 16), '[0-9]{16}')
         THEN SUBSTRING(TRIM(b.product_code), 1, 16) END AS BIGINT)
GROUP BY p.segment
