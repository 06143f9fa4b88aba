SELECT institution_id, DATE_TRUNC('month', awarded_on)::DATE AS month, COUNT(*) AS award_lines,
       SUM(award_amount) AS amount
FROM award_lines GROUP BY 1, 2
