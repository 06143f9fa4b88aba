a AS (SELECT tender_id, line_no, MAX(awarded_on) AS awarded_on FROM award_lines GROUP BY 1, 2),
d AS (
    SELECT t.institution_id, t.procedure_type, (a.awarded_on - t.opens_on)::DOUBLE AS days
    FROM tender_lines t JOIN a ON a.tender_id = t.tender_id AND a.line_no = t.line_no
    WHERE a.awarded_on - t.opens_on >= 0)
SELECT institution_id, procedure_type, COUNT(*) AS awarded_lines,
       QUANTILE_CONT(days, 0.25) AS p25_days, QUANTILE_CONT(days, 0.5) AS median_days,
       QUANTILE_CONT(days, 0.75) AS p75_days
FROM d GROUP BY 1, 2
