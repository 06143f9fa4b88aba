per_line AS (SELECT tender_id, line_no, COUNT(*) AS n FROM scope_bids GROUP BY 1, 2),
b AS (SELECT CASE WHEN n >= 8 THEN '8+' ELSE n::VARCHAR END AS bucket, COUNT(*) AS lines
      FROM per_line GROUP BY 1)
SELECT bucket, lines, lines / (SELECT SUM(lines) FROM b) AS share FROM b
