-- The six warehouse tables written as plain DuckDB SQL over the staging views
-- (stg_*). Used as an independent statement of what the Spark builders compute:
-- newest versions by QUALIFY, the rival median by a self-join, existence by
-- EXISTS. Every reference query in this folder starts with these CTEs.
WITH
f_tenders AS (
    SELECT * FROM stg_tenders
    QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY period DESC) = 1
),
f_tlines AS (
    SELECT * FROM stg_tender_lines
    QUALIFY row_number() OVER (PARTITION BY tender_id, line_no ORDER BY period DESC) = 1
),
tender_lines AS (
    SELECT l.tender_id, l.line_no, l.lot_no, h.institution_id,
           pdate(h.published_on) AS published_on, h.procedure_no, h.procedure_type,
           h.procedure_mode, h.status, h.title, pdate(h.opens_on) AS opens_on,
           h.tender_class, l.product_code, l.currency, pnum(l.fx_rate) AS fx_rate,
           pnum(h.tender_estimate) * fx(l.currency, l.fx_rate) AS tender_estimate,
           pnum(l.requested_qty) AS requested_qty,
           pnum(l.est_unit_price) * fx(l.currency, l.fx_rate) AS est_unit_price,
           pnum(l.line_budget) * fx(l.currency, l.fx_rate) AS line_budget,
           l.description,
           EXISTS (SELECT 1 FROM stg_award_lines a
                   WHERE a.tender_id = l.tender_id AND a.line_no = l.line_no) AS awarded
    FROM f_tlines l JOIN f_tenders h ON h.tender_id = l.tender_id
),
f_bids AS (
    SELECT * FROM stg_bids
    QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY period DESC) = 1
),
f_blines AS (
    SELECT * FROM stg_bid_lines
    QUALIFY row_number() OVER (PARTITION BY bid_id, line_no ORDER BY period DESC) = 1
),
bl_typed AS (
    SELECT b.tender_id, l.bid_id, l.line_no, b.supplier_id, pdate(b.bid_on) AS bid_on,
           b.bid_type, l.product_code, pnum(l.bid_qty) AS bid_qty, l.currency,
           pnum(l.fx_rate) AS fx_rate,
           pnum(l.bid_unit_price) * fx(l.currency, l.fx_rate) AS bid_unit_price,
           pnum(l.bid_qty) * pnum(l.bid_unit_price) * fx(l.currency, l.fx_rate) AS bid_amount
    FROM f_blines l JOIN f_bids b ON b.bid_id = l.bid_id
),
bl_unit AS (
    SELECT *, bid_amount / NULLIF(bid_qty, 0) AS unit FROM bl_typed
),
bl_rival AS (
    SELECT b.bid_id, b.line_no, MEDIAN(r.unit) AS rival_median
    FROM bl_unit b JOIN bl_unit r
      ON r.tender_id = b.tender_id AND r.line_no = b.line_no
     AND r.supplier_id IS NOT NULL AND r.supplier_id <> b.supplier_id AND r.unit IS NOT NULL
    GROUP BY b.bid_id, b.line_no
),
bl_bidders AS (
    SELECT tender_id, line_no, COUNT(DISTINCT supplier_id) AS bidder_count
    FROM bl_typed GROUP BY tender_id, line_no
),
bid_lines AS (
    SELECT b.tender_id, b.bid_id, b.line_no, b.supplier_id, b.bid_on, b.bid_type,
           b.product_code, b.bid_qty, b.currency, b.fx_rate, b.bid_unit_price, b.bid_amount,
           t.line_budget / NULLIF(b.bid_amount, 0) AS budget_ratio,
           c.bidder_count,
           CASE WHEN b.supplier_id IS NOT NULL THEN b.unit / NULLIF(r.rival_median, 0) END
               AS rival_price_ratio
    FROM bl_unit b
    LEFT JOIN tender_lines t ON t.tender_id = b.tender_id AND t.line_no = b.line_no
    LEFT JOIN bl_bidders c ON c.tender_id = b.tender_id AND c.line_no = b.line_no
    LEFT JOIN bl_rival r ON r.bid_id = b.bid_id AND r.line_no = b.line_no
),
f_awards AS (
    SELECT * FROM stg_awards
    QUALIFY row_number() OVER (PARTITION BY tender_id, line_no ORDER BY period DESC) = 1
),
f_alines AS (
    SELECT * FROM stg_award_lines
    QUALIFY row_number() OVER (PARTITION BY tender_id, line_no, bid_id ORDER BY period DESC) = 1
),
award_lines AS (
    SELECT l.tender_id, l.line_no, l.bid_id, h.institution_id, h.procedure_no,
           h.procedure_desc, pdate(h.awarded_on) AS awarded_on, l.supplier_id, l.product_code,
           pnum(l.award_qty) AS award_qty, l.currency, pnum(l.fx_rate) AS fx_rate,
           pnum(h.award_amount) * fx(l.currency, l.fx_rate) AS award_amount,
           pnum(l.award_unit_price) * fx(l.currency, l.fx_rate) AS award_unit_price
    FROM f_alines l JOIN f_awards h ON h.tender_id = l.tender_id AND h.line_no = l.line_no
),
raw_codes AS (
    SELECT SUBSTRING(TRIM(product_code), 1, 16) AS code, NULLIF(TRIM(description), '') AS descr
    FROM stg_tender_lines
    UNION ALL SELECT SUBSTRING(TRIM(product_code), 1, 16), NULL FROM stg_bid_lines
    UNION ALL SELECT SUBSTRING(TRIM(product_code), 1, 16), NULL FROM stg_award_lines
    UNION ALL SELECT SUBSTRING(TRIM(product_code), 1, 16), NULL FROM stg_awards
),
valid_codes AS (
    SELECT * FROM raw_codes WHERE regexp_full_match(code, '[0-9]{16}')
),
modal AS (
    SELECT code, descr FROM (
        SELECT code, descr, COUNT(*) AS n FROM valid_codes WHERE descr IS NOT NULL
        GROUP BY code, descr)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, descr) = 1
),
products AS (
    SELECT c.code::BIGINT AS product_id, LEFT(m.descr, 500) AS description,
           SUBSTRING(c.code, 1, 2)::INTEGER AS segment, s.segment_name
    FROM (SELECT DISTINCT code FROM valid_codes) c
    LEFT JOIN modal m ON m.code = c.code
    LEFT JOIN segment_names s ON s.segment = SUBSTRING(c.code, 1, 2)::INTEGER
),
institutions AS (
    SELECT r.institution_id, r.name, r.zone, pdate(r.joined_on) AS joined_on,
           COALESCE((SELECT COUNT(DISTINCT a.supplier_id) FROM award_lines a
                     WHERE a.institution_id = r.institution_id), 0) AS distinct_suppliers
    FROM (SELECT * FROM stg_institutions
          QUALIFY row_number() OVER (PARTITION BY institution_id ORDER BY period DESC) = 1) r
),
supplier_bids AS (
    SELECT DISTINCT supplier_id, bid_id FROM bid_lines
),
suppliers_counted AS (
    SELECT r.supplier_id, r.name, r.supplier_type, r.size, r.zone,
           pdate(r.registered_on) AS registered_on,
           (SELECT COUNT(*) FROM supplier_bids b WHERE b.supplier_id = r.supplier_id)
               AS bids_submitted,
           (SELECT COUNT(*) FROM supplier_bids b WHERE b.supplier_id = r.supplier_id
               AND EXISTS (SELECT 1 FROM award_lines a
                           WHERE a.supplier_id = b.supplier_id AND a.bid_id = b.bid_id))
               AS bids_won,
           (SELECT COUNT(DISTINCT product_code) FROM bid_lines b
             WHERE b.supplier_id = r.supplier_id) AS distinct_products
    FROM (SELECT * FROM stg_suppliers
          QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY period DESC) = 1) r
),
suppliers AS (
    SELECT supplier_id, name, supplier_type, size, zone, registered_on, bids_submitted,
           bids_won, CASE WHEN bids_submitted > 0 THEN bids_won / bids_submitted END AS win_rate,
           distinct_products
    FROM suppliers_counted
)
,
scope AS (
    -- Segment 42 over the last 12 months of publications.
    SELECT * FROM tender_lines
    WHERE regexp_full_match(SUBSTRING(TRIM(product_code), 1, 16), '[0-9]{16}')
      AND SUBSTRING(TRIM(product_code), 1, 2) = '42'
      AND published_on >= (SELECT MAX(published_on) FROM tender_lines) - INTERVAL 12 MONTH
),
scope_bids AS (
    SELECT b.* FROM bid_lines b
    WHERE EXISTS (SELECT 1 FROM scope s WHERE s.tender_id = b.tender_id AND s.line_no = b.line_no)
),
scope_awards AS (
    SELECT a.* FROM award_lines a
    WHERE EXISTS (SELECT 1 FROM scope s WHERE s.tender_id = a.tender_id AND s.line_no = a.line_no)
)
,
hist AS (
    SELECT DISTINCT b.supplier_id, b.bid_id, b.bid_on,
           EXISTS (SELECT 1 FROM award_lines a
                   WHERE a.supplier_id = b.supplier_id AND a.bid_id = b.bid_id) AS won
    FROM bid_lines b WHERE b.supplier_id IS NOT NULL AND b.bid_on IS NOT NULL
),
features AS (
    SELECT b.tender_id, b.line_no, b.bid_id, b.supplier_id, b.bid_on, t.opens_on, t.awarded,
           s.size, t.procedure_type, i.distinct_suppliers::DOUBLE AS distinct_suppliers,
           CASE WHEN b.bid_on IS NOT NULL AND b.supplier_id IS NOT NULL THEN
               (SELECT SUM(h.won::INTEGER)::DOUBLE / NULLIF(COUNT(*), 0) FROM hist h
                WHERE h.supplier_id = b.supplier_id AND h.bid_on < b.bid_on) END AS prior_win_rate,
           b.budget_ratio,
           CASE WHEN b.bid_on IS NOT NULL AND b.supplier_id IS NOT NULL THEN
               (SELECT COUNT(DISTINCT x.product_code)::DOUBLE FROM bid_lines x
                WHERE x.supplier_id = b.supplier_id AND x.bid_on < b.bid_on) END
               AS prior_distinct_products,
           t.requested_qty, b.bid_qty, b.bidder_count::DOUBLE AS bidder_count, b.rival_price_ratio
    FROM bid_lines b
    JOIN tender_lines t ON t.tender_id = b.tender_id AND t.line_no = b.line_no
    LEFT JOIN suppliers s ON s.supplier_id = b.supplier_id
    LEFT JOIN institutions i ON i.institution_id = t.institution_id
),
labelled AS (
    SELECT f.*,
           CASE WHEN EXISTS (SELECT 1 FROM award_lines a WHERE a.tender_id = f.tender_id
                             AND a.line_no = f.line_no AND a.bid_id = f.bid_id
                             AND a.supplier_id = f.supplier_id) THEN TRUE
                WHEN EXISTS (SELECT 1 FROM award_lines a WHERE a.tender_id = f.tender_id) THEN FALSE
                WHEN DATE '2026-09-30' - f.bid_on > 90 THEN FALSE END AS label
    FROM features f
),
ordered AS (
    SELECT *, row_number() OVER (ORDER BY bid_on ASC NULLS LAST, bid_id, line_no) AS row_no,
           COUNT(*) OVER () AS n
    FROM labelled WHERE label IS NOT NULL
),
train AS (SELECT * FROM ordered WHERE row_no <= FLOOR(0.8 * n)),
test AS (SELECT * FROM ordered WHERE row_no > FLOOR(0.8 * n))
,
line_stats AS (
    SELECT tender_id, line_no, COUNT(*) AS n, MEDIAN(bid_unit_price) AS m
    FROM bid_lines GROUP BY tender_id, line_no
),
bid_detail AS (
    SELECT b.*, ls.n,
           CASE WHEN ls.n >= 2 AND ls.m > 0 THEN b.bid_unit_price / ls.m END AS rel,
           EXISTS (SELECT 1 FROM award_lines a WHERE a.tender_id = b.tender_id
                   AND a.line_no = b.line_no) AS resolved,
           EXISTS (SELECT 1 FROM award_lines a WHERE a.tender_id = b.tender_id
                   AND a.line_no = b.line_no AND a.supplier_id = b.supplier_id) AS won,
           p.segment
    FROM bid_lines b
    JOIN line_stats ls ON ls.tender_id = b.tender_id AND ls.line_no = b.line_no
    LEFT JOIN products p ON p.product_id = TRY_CAST(
        CASE WHEN regexp_full_match(SUBSTRING(TRIM(b.product_code), 1, 16), '[0-9]{16}')
             THEN SUBSTRING(TRIM(b.product_code), 1, 16) END AS BIGINT)
),
behaviour AS (
    SELECT d.supplier_id, s.size, s.supplier_type, s.zone,
           COUNT(*) AS lines_bid, COUNT(DISTINCT d.tender_id) AS tenders,
           COUNT(DISTINCT d.segment) AS segments,
           (SELECT COUNT(DISTINCT t.institution_id) FROM bid_lines x
              JOIN (SELECT DISTINCT tender_id, institution_id FROM tender_lines) t
                ON t.tender_id = x.tender_id
             WHERE x.supplier_id = d.supplier_id
            HAVING COUNT(*) > 0) AS institutions,
           COUNT(*) FILTER (WHERE d.resolved) AS resolved_lines,
           COUNT(*) FILTER (WHERE d.resolved AND d.won) AS lines_won,
           AVG(d.n - 1) AS mean_rivals, MEDIAN(d.rel) AS median_relative_price,
           COALESCE((SELECT SUM(a.award_amount) FROM award_lines a
                     WHERE a.supplier_id = d.supplier_id), 0) AS awarded_amount
    FROM bid_detail d LEFT JOIN suppliers s ON s.supplier_id = d.supplier_id
    GROUP BY d.supplier_id, s.size, s.supplier_type, s.zone
),
clustered AS (
    SELECT *, CASE WHEN lines_won > 0 THEN awarded_amount / lines_won ELSE 0 END AS ticket,
           LN(1 + lines_bid) AS log_lines, LN(GREATEST(segments, 1)) AS log_segments,
           LN(GREATEST(COALESCE(institutions, 1), 1)) AS log_institutions,
           lines_won / resolved_lines AS win_rate, LN(1 + mean_rivals) AS log_rivals,
           LN(CASE WHEN median_relative_price IS NULL THEN 1
                   ELSE LEAST(GREATEST(median_relative_price, 0.25), 4) END) AS log_price,
           LN(1 + CASE WHEN lines_won > 0 THEN awarded_amount / lines_won ELSE 0 END) AS log_ticket
    FROM behaviour WHERE resolved_lines >= 5
),
feature_long AS (
    UNPIVOT (SELECT supplier_id, log_lines, log_segments, log_institutions, win_rate, log_rivals,
                    log_price, log_ticket FROM clustered)
    ON log_lines, log_segments, log_institutions, win_rate, log_rivals, log_price, log_ticket
    INTO NAME feature VALUE value
),
feature_z AS (
    SELECT f.supplier_id, f.feature, f.value,
           CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 0.0 ELSE (f.value - s.mu) / s.sd END AS z
    FROM feature_long f
    JOIN (SELECT feature, AVG(value) AS mu, STDDEV_POP(value) AS sd FROM feature_long
          GROUP BY feature) s ON s.feature = f.feature
)
