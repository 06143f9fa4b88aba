checked AS (
    SELECT 'tenders' AS child, 'institutions' AS parent, EXISTS (SELECT 1 FROM stg_institutions p WHERE p.institution_id = c.institution_id) AS found
    FROM (SELECT DISTINCT institution_id FROM stg_tenders WHERE institution_id IS NOT NULL) c
    UNION ALL
    SELECT 'tender_lines' AS child, 'tenders' AS parent, EXISTS (SELECT 1 FROM stg_tenders p WHERE p.tender_id = c.tender_id) AS found
    FROM (SELECT DISTINCT tender_id FROM stg_tender_lines WHERE tender_id IS NOT NULL) c
    UNION ALL
    SELECT 'bids' AS child, 'tenders' AS parent, EXISTS (SELECT 1 FROM stg_tenders p WHERE p.tender_id = c.tender_id) AS found
    FROM (SELECT DISTINCT tender_id FROM stg_bids WHERE tender_id IS NOT NULL) c
    UNION ALL
    SELECT 'bids' AS child, 'suppliers' AS parent, EXISTS (SELECT 1 FROM stg_suppliers p WHERE p.supplier_id = c.supplier_id) AS found
    FROM (SELECT DISTINCT supplier_id FROM stg_bids WHERE supplier_id IS NOT NULL) c
    UNION ALL
    SELECT 'award_lines' AS child, 'suppliers' AS parent, EXISTS (SELECT 1 FROM stg_suppliers p WHERE p.supplier_id = c.supplier_id) AS found
    FROM (SELECT DISTINCT supplier_id FROM stg_award_lines WHERE supplier_id IS NOT NULL) c
    UNION ALL
    SELECT 'bid_lines' AS child, 'bids' AS parent, EXISTS (SELECT 1 FROM stg_bids p WHERE p.bid_id = c.bid_id) AS found
    FROM (SELECT DISTINCT bid_id FROM stg_bid_lines WHERE bid_id IS NOT NULL) c
    UNION ALL
    SELECT 'award_lines' AS child, 'awards' AS parent, EXISTS (SELECT 1 FROM stg_awards p WHERE p.tender_id = c.tender_id AND p.line_no = c.line_no) AS found
    FROM (SELECT DISTINCT tender_id, line_no FROM stg_award_lines WHERE tender_id IS NOT NULL AND line_no IS NOT NULL) c
    UNION ALL
    SELECT 'awards' AS child, 'award_lines' AS parent, EXISTS (SELECT 1 FROM stg_award_lines p WHERE p.tender_id = c.tender_id AND p.line_no = c.line_no) AS found
    FROM (SELECT DISTINCT tender_id, line_no FROM stg_awards WHERE tender_id IS NOT NULL AND line_no IS NOT NULL) c
    UNION ALL
    SELECT 'awards' AS child, 'tender_lines' AS parent, EXISTS (SELECT 1 FROM stg_tender_lines p WHERE p.tender_id = c.tender_id AND p.line_no = c.line_no) AS found
    FROM (SELECT DISTINCT tender_id, line_no FROM stg_awards WHERE tender_id IS NOT NULL AND line_no IS NOT NULL) c
    UNION ALL
    SELECT 'award_lines' AS child, 'bid_lines' AS parent, EXISTS (SELECT 1 FROM stg_bid_lines p WHERE p.bid_id = c.bid_id AND p.line_no = c.line_no) AS found
    FROM (SELECT DISTINCT bid_id, line_no FROM stg_award_lines WHERE bid_id IS NOT NULL AND line_no IS NOT NULL) c)
SELECT child, parent, COUNT(*) AS keys, COUNT(*) FILTER (WHERE NOT found) AS unmatched,
       COUNT(*) FILTER (WHERE NOT found) / COUNT(*) AS share
FROM checked GROUP BY child, parent
