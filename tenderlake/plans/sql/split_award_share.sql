w AS (SELECT tender_id, line_no, COUNT(DISTINCT supplier_id) AS winners FROM award_lines GROUP BY 1, 2),
l AS (
    SELECT p.segment, w.winners
    FROM tender_lines t
    JOIN w ON w.tender_id = t.tender_id AND w.line_no = t.line_no
    LEFT JOIN products p ON p.product_id = TRY_CAST(
        CASE WHEN regexp_full_match(SUBSTRING(TRIM(t.product_code), 1, 16), '[0-9]{16}')
             THEN SUBSTRING(TRIM(t.product_code), 1, 16) END AS BIGINT))
SELECT segment, COUNT(*) AS awarded_lines,
       COUNT(*) FILTER (WHERE winners >= 2) AS split_lines,
       COUNT(*) FILTER (WHERE winners >= 2) / COUNT(*) AS split_share
FROM l GROUP BY segment
