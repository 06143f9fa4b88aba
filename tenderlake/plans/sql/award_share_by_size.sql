k AS (
    SELECT p.size, a.award_amount, a.supplier_id FROM scope_awards a
    JOIN suppliers p ON p.supplier_id = a.supplier_id
    WHERE p.size IN ('Microemprendedor', 'Pequeña', 'Mediana', 'Grande')),
g AS (SELECT size, SUM(award_amount) AS amount, COUNT(DISTINCT supplier_id) AS winners
      FROM k GROUP BY size),
s AS (SELECT *, amount / (SELECT SUM(amount) FROM g) AS share FROM g)
SELECT size, amount, winners, share,
       1 - COALESCE((SELECT share FROM s WHERE size = 'Grande'), 0) AS sme_share FROM s
