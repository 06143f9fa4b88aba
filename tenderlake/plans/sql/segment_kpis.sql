SELECT (SELECT COUNT(DISTINCT tender_id) FROM scope) AS tenders,
       (SELECT SUM(award_amount) FROM scope_awards) AS awarded_amount,
       (SELECT COUNT(DISTINCT supplier_id) FROM scope_bids) AS bidders,
       (SELECT COUNT(*) / NULLIF(COUNT(DISTINCT (tender_id, line_no)), 0) FROM scope_bids)
           AS bids_per_line
