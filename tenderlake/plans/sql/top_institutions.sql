p AS (
    SELECT s.institution_id, i.name, s.tender_id, (a.awarded_on - s.published_on) AS days
    FROM scope s
    JOIN institutions i ON i.institution_id = s.institution_id
    LEFT JOIN award_lines a ON a.tender_id = s.tender_id AND a.line_no = s.line_no
                           AND a.awarded_on >= s.published_on),
g AS (SELECT institution_id, ANY_VALUE(name) AS name, COUNT(DISTINCT tender_id) AS tenders,
             MEDIAN(days::DOUBLE) AS median_days FROM p GROUP BY institution_id)
SELECT *, row_number() OVER (ORDER BY tenders DESC, institution_id)::INTEGER AS rank
FROM g ORDER BY tenders DESC, institution_id LIMIT 20
