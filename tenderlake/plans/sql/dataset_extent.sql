SELECT (SELECT MIN(published_on) FROM tender_lines) AS first_published,
       (SELECT MAX(published_on) FROM tender_lines) AS last_published,
       (SELECT COUNT(DISTINCT institution_id) FROM tender_lines) AS active_institutions,
       (SELECT COUNT(*) FROM award_lines) AS awards,
       (SELECT MIN(awarded_on) FROM award_lines) AS first_awarded,
       (SELECT MAX(awarded_on) FROM award_lines) AS last_awarded
