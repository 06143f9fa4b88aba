f AS (
    SELECT s.tender_id, s.title, i.name AS institution_name, s.published_on, s.opens_on,
           s.tender_estimate, s.status
    FROM scope s JOIN institutions i ON i.institution_id = s.institution_id
    QUALIFY row_number() OVER (PARTITION BY s.tender_id ORDER BY s.line_no) = 1)
SELECT *, row_number() OVER (ORDER BY published_on DESC, tender_id)::INTEGER AS rank
FROM f ORDER BY published_on DESC, tender_id LIMIT 30
