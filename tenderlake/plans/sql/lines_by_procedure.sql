SELECT procedure_type, COUNT(*) AS lines FROM tender_lines GROUP BY procedure_type
