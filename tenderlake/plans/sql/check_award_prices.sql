priced AS (
    SELECT tender_id, line_no, bid_id, SUBSTRING(TRIM(product_code), 1, 16) AS product_code, awarded_on, award_unit_price
    FROM award_lines
    WHERE regexp_full_match(SUBSTRING(TRIM(product_code), 1, 16), '[0-9]{16}') AND awarded_on IS NOT NULL AND award_unit_price > 0),
compared AS (
    SELECT p.tender_id, p.line_no, p.bid_id, p.product_code, p.awarded_on, p.award_unit_price,
           COUNT(e.award_unit_price) AS earlier_awards, MEDIAN(e.award_unit_price) AS usual_price
    FROM priced p LEFT JOIN priced e
      ON e.product_code = p.product_code AND e.awarded_on BETWEEN p.awarded_on - 365 AND p.awarded_on - 1
    GROUP BY ALL)
SELECT *, award_unit_price / usual_price AS price_ratio FROM compared
