r AS (SELECT lines_bid::DOUBLE AS lines_bid, segments::DOUBLE AS segments,
             COALESCE(institutions, 1)::DOUBLE AS inst1, win_rate, mean_rivals,
             CASE WHEN median_relative_price IS NULL THEN 1
                  ELSE LEAST(GREATEST(median_relative_price, 0.25), 4) END AS price,
             ticket, log_lines, log_segments, log_institutions, log_rivals, log_price, log_ticket
      FROM clustered),
pairs AS (
    SELECT 'log_lines' AS feature, lines_bid AS b, log_lines AS a FROM r
    UNION ALL SELECT 'log_segments', segments, log_segments FROM r
    UNION ALL SELECT 'log_institutions', inst1, log_institutions FROM r
    UNION ALL SELECT 'win_rate', win_rate, win_rate FROM r
    UNION ALL SELECT 'log_rivals', mean_rivals, log_rivals FROM r
    UNION ALL SELECT 'log_price', price, log_price FROM r
    UNION ALL SELECT 'log_ticket', ticket, log_ticket FROM r),
m AS (SELECT feature, COUNT(*) AS n, AVG(b) AS mb, AVG(a) AS ma FROM pairs GROUP BY feature),
c AS (SELECT p.feature, m.n,
             AVG(POWER(p.b - m.mb, 2)) AS b2, AVG(POWER(p.b - m.mb, 3)) AS b3,
             AVG(POWER(p.a - m.ma, 2)) AS a2, AVG(POWER(p.a - m.ma, 3)) AS a3
      FROM pairs p JOIN m ON m.feature = p.feature GROUP BY p.feature, m.n)
SELECT feature,
       CASE WHEN n >= 3 AND b2 > 0 THEN b3 / POWER(b2, 1.5) * SQRT(n * (n - 1)) / (n - 2) END
           AS skew_before,
       CASE WHEN n >= 3 AND a2 > 0 THEN a3 / POWER(a2, 1.5) * SQRT(n * (n - 1)) / (n - 2) END
           AS skew_after
FROM c
