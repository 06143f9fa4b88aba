u AS (SELECT 'stg_tender_lines' AS "table", currency, fx_rate FROM stg_tender_lines
      UNION ALL SELECT 'stg_bid_lines', currency, fx_rate FROM stg_bid_lines
      UNION ALL SELECT 'stg_award_lines', currency, fx_rate FROM stg_award_lines),
g AS (SELECT "table", currency, COUNT(*) AS "rows",
             COUNT(*) FILTER (WHERE COALESCE(pnum(fx_rate) > 0, FALSE) = FALSE) AS no_rate
      FROM u GROUP BY 1, 2)
SELECT "table", currency, "rows", "rows" / SUM("rows") OVER (PARTITION BY "table") AS share, no_rate
FROM g
