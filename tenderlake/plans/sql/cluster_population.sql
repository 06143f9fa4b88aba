SELECT COUNT(*) FILTER (WHERE resolved_lines >= 5) AS clustered,
       COUNT(*) FILTER (WHERE resolved_lines < 5) AS occasional,
       SUM(lines_bid) FILTER (WHERE resolved_lines >= 5) / SUM(lines_bid) AS line_share
FROM behaviour
