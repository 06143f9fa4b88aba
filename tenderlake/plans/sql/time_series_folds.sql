k AS (SELECT COUNT(*) AS n, COUNT(*) // 6 AS t FROM train),
f AS (SELECT i AS fold, k.n - (6 - i) * k.t + 1 AS lo, k.n - (5 - i) * k.t AS hi
      FROM range(1, 6) r(i), k)
SELECT f.fold::INTEGER AS fold, (f.lo - 1)::BIGINT AS train_rows,
       (SELECT COUNT(*) FROM train x WHERE x.row_no BETWEEN f.lo AND f.hi) AS valid_rows,
       (SELECT MIN(bid_on) FROM train x WHERE x.row_no BETWEEN f.lo AND f.hi) AS valid_first_bid_on,
       (SELECT MAX(bid_on) FROM train x WHERE x.row_no BETWEEN f.lo AND f.hi) AS valid_last_bid_on
FROM f
