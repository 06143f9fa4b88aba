SELECT 'published' AS kind, DATE_TRUNC('month', published_on)::DATE AS month,
       COUNT(DISTINCT tender_id) AS tenders
FROM scope GROUP BY 2
UNION ALL
SELECT 'awarded', DATE_TRUNC('month', awarded_on)::DATE, COUNT(DISTINCT tender_id)
FROM scope_awards GROUP BY 2
