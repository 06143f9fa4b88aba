g AS (
    SELECT a.supplier_id, ANY_VALUE(p.name) AS name, ANY_VALUE(p.size) AS size,
           COUNT(DISTINCT a.tender_id) AS tenders_won, SUM(a.award_amount) AS amount
    FROM scope_awards a JOIN suppliers p ON p.supplier_id = a.supplier_id
    GROUP BY a.supplier_id)
SELECT *, row_number() OVER (ORDER BY amount DESC NULLS LAST, supplier_id)::INTEGER AS rank
FROM g ORDER BY amount DESC NULLS LAST, supplier_id LIMIT 15
