r AS (
    SELECT a.award_unit_price / s.est_unit_price AS ratio FROM award_lines a
    JOIN scope s ON s.tender_id = a.tender_id AND s.line_no = a.line_no
    WHERE s.est_unit_price > 0 AND a.award_unit_price > 0),
x AS (SELECT LEAST(GREATEST(ratio, 0.0), 2.0) - 1.0 AS x FROM r WHERE ratio IS NOT NULL),
b AS (SELECT LEAST(FLOOR((x + 1.0) * 10.0), 19)::INTEGER AS bin FROM x)
SELECT bin, -1.0 + bin / 10.0 AS lower, COUNT(*) AS "rows" FROM b GROUP BY bin
