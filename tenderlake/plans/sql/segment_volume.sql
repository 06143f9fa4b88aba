SELECT p.segment, COUNT(*) AS lines FROM tender_lines t
JOIN products p ON p.product_id = TRY_CAST(
    CASE WHEN regexp_full_match(SUBSTRING(TRIM(t.product_code), 1, 16), '[0-9]{16}')
         THEN SUBSTRING(TRIM(t.product_code), 1, 16) END AS BIGINT)
GROUP BY p.segment
