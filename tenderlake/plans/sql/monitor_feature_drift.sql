sides AS (
    SELECT 1 AS o, 0 AS n, size, procedure_type, distinct_suppliers, prior_win_rate, budget_ratio, prior_distinct_products,
           requested_qty, bid_qty, bidder_count, rival_price_ratio FROM train
    UNION ALL
    SELECT 0, 1, size, procedure_type, distinct_suppliers, prior_win_rate, budget_ratio, prior_distinct_products,
           requested_qty, bid_qty, bidder_count, rival_price_ratio
    FROM features WHERE NOT awarded AND DATE '2026-09-30' - opens_on BETWEEN 0 AND 90),
numbers AS (
    UNPIVOT (SELECT * EXCLUDE (size, procedure_type) FROM sides) ON * EXCLUDE (o, n) INTO NAME feature VALUE v),
categories AS (
    SELECT 'size' AS feature, size AS v, SUM(o) AS o, SUM(n) AS n FROM sides GROUP BY size
    UNION ALL SELECT 'procedure_type', procedure_type, SUM(o), SUM(n) FROM sides GROUP BY procedure_type),
upto AS (SELECT feature, SUM(o) OVER w AS o, SUM(n) OVER w AS n FROM numbers WINDOW w AS (PARTITION BY feature ORDER BY v)),
tops AS (SELECT feature, NULLIF(SUM(o), 0) AS all_o, NULLIF(SUM(n), 0) AS all_n FROM numbers GROUP BY feature),
shifts AS (
    SELECT feature, MAX(ABS(o / all_o - n / all_n)) AS shift FROM upto JOIN tops USING (feature) GROUP BY feature
    UNION ALL
    SELECT feature, SUM(ABS(o / (SELECT NULLIF(SUM(o), 0) FROM sides) - n / (SELECT NULLIF(SUM(n), 0) FROM sides))) / 2
    FROM categories GROUP BY feature),
rows_of AS (SELECT NULLIF(SUM(o), 0) AS o, NULLIF(SUM(n), 0) AS n FROM sides),
filled AS (
    SELECT feature, SUM(o) AS o, SUM(n) AS n FROM numbers GROUP BY feature
    UNION ALL SELECT feature, SUM(o), SUM(n) FROM categories WHERE v IS NOT NULL GROUP BY feature),
names AS (
    SELECT UNNEST(['size', 'procedure_type', 'distinct_suppliers', 'prior_win_rate', 'budget_ratio', 'prior_distinct_products',
                   'requested_qty', 'bid_qty', 'bidder_count', 'rival_price_ratio']) AS feature)
SELECT feature, 1 - COALESCE(f.o, 0) / r.o AS old_null_share, 1 - COALESCE(f.n, 0) / r.n AS new_null_share, shift
FROM names LEFT JOIN filled f USING (feature) LEFT JOIN shifts USING (feature) CROSS JOIN rows_of r
