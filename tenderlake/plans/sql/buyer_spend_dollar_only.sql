judged AS (SELECT *, COALESCE(currency = 'CRC' OR (currency = 'USD' AND fx_rate > 0), FALSE) AS valid FROM award_lines)
SELECT institution_id, COUNT(*) AS award_lines, SUM(award_amount) FILTER (WHERE valid) AS amount,
       COUNT(*) FILTER (WHERE NOT valid OR award_amount IS NULL) AS left_out_lines,
       COALESCE(SUM(award_amount) FILTER (WHERE NOT valid), 0) AS left_out_amount
FROM judged GROUP BY institution_id
