small AS (
    SELECT institution_id, SUBSTRING(TRIM(product_code), 1, 16) AS product_code, tender_id, published_on, SUM(line_budget) AS budget
    FROM tender_lines
    WHERE procedure_type = 'LICITACION REDUCIDA' AND regexp_full_match(SUBSTRING(TRIM(product_code), 1, 16), '[0-9]{16}')
      AND institution_id IS NOT NULL AND published_on IS NOT NULL
    GROUP BY ALL),
gaps AS (
    SELECT *, COALESCE(published_on - LAG(published_on) OVER w > 30, TRUE) AS starts
    FROM small WINDOW w AS (PARTITION BY institution_id, product_code ORDER BY published_on, tender_id)),
series AS (
    SELECT *, SUM(starts::INTEGER) OVER (PARTITION BY institution_id, product_code ORDER BY published_on, tender_id) AS series
    FROM gaps)
SELECT institution_id, product_code, MIN(published_on) AS first_published, MAX(published_on) AS last_published,
       COUNT(*) AS tenders, SUM(budget) AS budget
FROM series GROUP BY institution_id, product_code, series HAVING COUNT(*) >= 3
