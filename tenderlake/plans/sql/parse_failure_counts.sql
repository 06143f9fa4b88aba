SELECT 'stg_institutions' AS "table", 'joined_on' AS "column", COUNT(joined_on) AS non_null,
       COUNT(*) FILTER (WHERE joined_on IS NOT NULL AND pdate(joined_on) IS NULL) AS failures
FROM stg_institutions
UNION ALL
SELECT 'stg_suppliers' AS "table", 'registered_on' AS "column", COUNT(registered_on) AS non_null,
       COUNT(*) FILTER (WHERE registered_on IS NOT NULL AND pdate(registered_on) IS NULL) AS failures
FROM stg_suppliers
UNION ALL
SELECT 'stg_tenders' AS "table", 'published_on' AS "column", COUNT(published_on) AS non_null,
       COUNT(*) FILTER (WHERE published_on IS NOT NULL AND pdate(published_on) IS NULL) AS failures
FROM stg_tenders
UNION ALL
SELECT 'stg_tenders' AS "table", 'opens_on' AS "column", COUNT(opens_on) AS non_null,
       COUNT(*) FILTER (WHERE opens_on IS NOT NULL AND pdate(opens_on) IS NULL) AS failures
FROM stg_tenders
UNION ALL
SELECT 'stg_tenders' AS "table", 'tender_estimate' AS "column", COUNT(tender_estimate) AS non_null,
       COUNT(*) FILTER (WHERE tender_estimate IS NOT NULL AND pnum(tender_estimate) IS NULL) AS failures
FROM stg_tenders
UNION ALL
SELECT 'stg_tender_lines' AS "table", 'requested_qty' AS "column", COUNT(requested_qty) AS non_null,
       COUNT(*) FILTER (WHERE requested_qty IS NOT NULL AND pnum(requested_qty) IS NULL) AS failures
FROM stg_tender_lines
UNION ALL
SELECT 'stg_tender_lines' AS "table", 'est_unit_price' AS "column", COUNT(est_unit_price) AS non_null,
       COUNT(*) FILTER (WHERE est_unit_price IS NOT NULL AND pnum(est_unit_price) IS NULL) AS failures
FROM stg_tender_lines
UNION ALL
SELECT 'stg_tender_lines' AS "table", 'fx_rate' AS "column", COUNT(fx_rate) AS non_null,
       COUNT(*) FILTER (WHERE fx_rate IS NOT NULL AND pnum(fx_rate) IS NULL) AS failures
FROM stg_tender_lines
UNION ALL
SELECT 'stg_tender_lines' AS "table", 'line_budget' AS "column", COUNT(line_budget) AS non_null,
       COUNT(*) FILTER (WHERE line_budget IS NOT NULL AND pnum(line_budget) IS NULL) AS failures
FROM stg_tender_lines
UNION ALL
SELECT 'stg_bids' AS "table", 'bid_on' AS "column", COUNT(bid_on) AS non_null,
       COUNT(*) FILTER (WHERE bid_on IS NOT NULL AND pdate(bid_on) IS NULL) AS failures
FROM stg_bids
UNION ALL
SELECT 'stg_bid_lines' AS "table", 'bid_qty' AS "column", COUNT(bid_qty) AS non_null,
       COUNT(*) FILTER (WHERE bid_qty IS NOT NULL AND pnum(bid_qty) IS NULL) AS failures
FROM stg_bid_lines
UNION ALL
SELECT 'stg_bid_lines' AS "table", 'bid_unit_price' AS "column", COUNT(bid_unit_price) AS non_null,
       COUNT(*) FILTER (WHERE bid_unit_price IS NOT NULL AND pnum(bid_unit_price) IS NULL) AS failures
FROM stg_bid_lines
UNION ALL
SELECT 'stg_bid_lines' AS "table", 'fx_rate' AS "column", COUNT(fx_rate) AS non_null,
       COUNT(*) FILTER (WHERE fx_rate IS NOT NULL AND pnum(fx_rate) IS NULL) AS failures
FROM stg_bid_lines
UNION ALL
SELECT 'stg_awards' AS "table", 'awarded_on' AS "column", COUNT(awarded_on) AS non_null,
       COUNT(*) FILTER (WHERE awarded_on IS NOT NULL AND pdate(awarded_on) IS NULL) AS failures
FROM stg_awards
UNION ALL
SELECT 'stg_awards' AS "table", 'award_amount' AS "column", COUNT(award_amount) AS non_null,
       COUNT(*) FILTER (WHERE award_amount IS NOT NULL AND pnum(award_amount) IS NULL) AS failures
FROM stg_awards
UNION ALL
SELECT 'stg_award_lines' AS "table", 'award_qty' AS "column", COUNT(award_qty) AS non_null,
       COUNT(*) FILTER (WHERE award_qty IS NOT NULL AND pnum(award_qty) IS NULL) AS failures
FROM stg_award_lines
UNION ALL
SELECT 'stg_award_lines' AS "table", 'award_unit_price' AS "column", COUNT(award_unit_price) AS non_null,
       COUNT(*) FILTER (WHERE award_unit_price IS NOT NULL AND pnum(award_unit_price) IS NULL) AS failures
FROM stg_award_lines
UNION ALL
SELECT 'stg_award_lines' AS "table", 'fx_rate' AS "column", COUNT(fx_rate) AS non_null,
       COUNT(*) FILTER (WHERE fx_rate IS NOT NULL AND pnum(fx_rate) IS NULL) AS failures
FROM stg_award_lines
