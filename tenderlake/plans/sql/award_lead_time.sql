d AS (
    SELECT (a.awarded_on - s.published_on)::DOUBLE AS days FROM award_lines a
    JOIN scope s ON s.tender_id = a.tender_id AND s.line_no = a.line_no
    WHERE a.awarded_on - s.published_on >= 0)
SELECT QUANTILE_CONT(days, 0.25) AS p25, QUANTILE_CONT(days, 0.5) AS p50,
       QUANTILE_CONT(days, 0.75) AS p75, COUNT(*) AS awards FROM d
