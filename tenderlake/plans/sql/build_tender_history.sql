copies AS (SELECT DISTINCT * FROM stg_tenders),
changes AS (
    SELECT *, ROW(institution_id, published_on, procedure_no, procedure_type, procedure_mode, status, title, opens_on,
                  tender_class, tender_estimate)::VARCHAR AS told,
           LAG(told) OVER (PARTITION BY tender_id ORDER BY period) AS before
    FROM copies),
starts AS (SELECT * FROM changes WHERE told IS DISTINCT FROM before)
SELECT tender_id, (ROW_NUMBER() OVER w)::INTEGER AS version, period AS valid_from, LEAD(period) OVER w AS valid_to, status,
       pdate(opens_on) AS opens_on, pnum(tender_estimate) AS tender_estimate
FROM starts WINDOW w AS (PARTITION BY tender_id ORDER BY period)
