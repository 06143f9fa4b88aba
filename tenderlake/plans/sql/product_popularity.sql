g AS (SELECT product_code, COUNT(*) AS n FROM bid_lines GROUP BY product_code),
b AS (SELECT CASE WHEN n <= 2 THEN '1-2' WHEN n <= 5 THEN '3-5' WHEN n <= 25 THEN '6-25'
                  ELSE '25+' END AS bucket,
             CASE WHEN n <= 2 THEN 1 WHEN n <= 5 THEN 2 WHEN n <= 25 THEN 3 ELSE 4 END AS sort_order
      FROM g)
SELECT bucket, COUNT(*) AS products, sort_order::INTEGER AS sort_order FROM b GROUP BY 1, 3
