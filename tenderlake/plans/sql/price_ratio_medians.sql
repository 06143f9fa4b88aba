est AS (SELECT tender_id, line_no, est_unit_price FROM scope WHERE est_unit_price > 0),
r_award AS (
    SELECT a.award_unit_price / e.est_unit_price AS ratio FROM award_lines a
    JOIN est e ON e.tender_id = a.tender_id AND e.line_no = a.line_no
    WHERE a.award_unit_price > 0),
r_offer AS (
    SELECT b.bid_unit_price / e.est_unit_price AS ratio FROM bid_lines b
    JOIN est e ON e.tender_id = b.tender_id AND e.line_no = b.line_no
    WHERE b.bid_unit_price > 0)
SELECT (SELECT MEDIAN(ratio) FROM r_award) AS median_award_ratio,
       (SELECT MEDIAN(ratio) FROM r_offer) AS median_offer_ratio,
       (SELECT COUNT(ratio) FROM r_award) AS award_ratios
