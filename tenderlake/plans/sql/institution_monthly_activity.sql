m AS (SELECT institution_id, DATE_TRUNC('month', published_on) AS month,
             COUNT(DISTINCT tender_id) AS n
      FROM tender_lines WHERE published_on IS NOT NULL GROUP BY 1, 2),
g AS (SELECT institution_id, COUNT(*) AS active_months, SUM(n)::BIGINT AS total_tenders
      FROM m GROUP BY 1)
SELECT g.institution_id, i.name,
       ROUND(g.total_tenders::DECIMAL(38, 10) / g.active_months, 2)::DOUBLE AS mean_per_month,
       g.active_months, g.total_tenders
FROM g LEFT JOIN institutions i ON i.institution_id = g.institution_id
