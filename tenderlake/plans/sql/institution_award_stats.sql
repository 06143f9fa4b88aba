g AS (SELECT institution_id, COUNT(DISTINCT supplier_id) AS suppliers,
             COUNT(DISTINCT product_code) AS products, COUNT(*) AS award_lines
      FROM award_lines GROUP BY 1)
SELECT g.institution_id, i.name, g.suppliers, g.products, g.award_lines
FROM g LEFT JOIN institutions i ON i.institution_id = g.institution_id
