g AS (SELECT tender_id, title, published_on, tender_estimate, COUNT(*) AS lines
      FROM tender_lines WHERE published_on >= DATE '2026-01-01'
      GROUP BY tender_id, title, published_on, tender_estimate)
SELECT *, row_number() OVER (ORDER BY tender_estimate DESC NULLS LAST, tender_id,
                                      tender_estimate)::INTEGER AS rank
FROM g ORDER BY rank LIMIT 10
