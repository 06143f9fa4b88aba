waits AS (
    SELECT b.bid_on, COALESCE(a.awarded_on <= DATE '2026-09-30', FALSE) AS decided,
           LEAST(COALESCE(a.awarded_on, DATE '2026-09-30'), DATE '2026-09-30') - b.bid_on AS days
    FROM (SELECT DISTINCT bid_id, tender_id, bid_on FROM bid_lines WHERE bid_on <= DATE '2026-09-30') b
    LEFT JOIN (SELECT tender_id, MIN(awarded_on) AS awarded_on FROM award_lines GROUP BY tender_id) a USING (tender_id)
    WHERE a.awarded_on >= b.bid_on OR NOT EXISTS (SELECT 1 FROM award_lines x WHERE x.tender_id = b.tender_id)),
waits_by_quarter AS (SELECT DATE_TRUNC('quarter', bid_on)::DATE AS quarter, * FROM waits),
risks AS (
    SELECT quarter, days, (SELECT COUNT(*) FROM waits_by_quarter o WHERE o.quarter = w.quarter AND o.days >= w.days) AS at_risk,
           COUNT(*) AS decided
    FROM waits_by_quarter w WHERE decided GROUP BY quarter, days)
SELECT quarter, days::INTEGER AS days, at_risk, decided,
       PRODUCT(1 - decided / at_risk) OVER (PARTITION BY quarter ORDER BY days) AS undecided_share
FROM risks
