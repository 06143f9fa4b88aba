m AS (SELECT institution_id, DATE_TRUNC('month', published_on) AS month,
             COUNT(DISTINCT tender_id) AS n
      FROM tender_lines WHERE published_on IS NOT NULL GROUP BY 1, 2),
act AS (SELECT m.institution_id, i.name, COUNT(*) AS active_months, SUM(n)::BIGINT AS total_tenders,
               ROUND(SUM(n)::DECIMAL(38, 10) / COUNT(*), 2)::DOUBLE AS mean_per_month
        FROM m LEFT JOIN institutions i ON i.institution_id = m.institution_id
        GROUP BY m.institution_id, i.name),
aw AS (SELECT a.institution_id, i.name, COUNT(DISTINCT a.supplier_id) AS suppliers,
              COUNT(DISTINCT a.product_code) AS products, COUNT(*) AS award_lines
       FROM award_lines a LEFT JOIN institutions i ON i.institution_id = a.institution_id
       GROUP BY a.institution_id, i.name)
SELECT COALESCE(act.institution_id, aw.institution_id) AS institution_id,
       COALESCE(act.name, aw.name) AS name, act.mean_per_month, act.active_months,
       act.total_tenders, aw.suppliers, aw.products, aw.award_lines
FROM act FULL OUTER JOIN aw ON act.institution_id IS NOT DISTINCT FROM aw.institution_id
ORDER BY act.total_tenders DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 30
