c AS (
    SELECT tender_id, line_no, est_unit_price,
           CASE WHEN regexp_full_match(SUBSTRING(TRIM(product_code), 1, 16), '[0-9]{16}')
                THEN SUBSTRING(TRIM(product_code), 1, 16) END AS code
    FROM tender_lines),
r AS (
    SELECT CAST(SUBSTRING(c.code, 1, 2) AS INTEGER) AS segment,
           CAST(date_trunc('month', a.awarded_on) AS DATE) AS month,
           a.award_unit_price / c.est_unit_price AS ratio
    FROM award_lines a JOIN c ON c.tender_id = a.tender_id AND c.line_no = a.line_no
    WHERE a.award_unit_price > 0 AND c.est_unit_price > 0 AND c.code IS NOT NULL)
SELECT segment, month, COUNT(*) AS award_lines, MEDIAN(ratio) AS median_award_ratio
FROM r GROUP BY 1, 2
