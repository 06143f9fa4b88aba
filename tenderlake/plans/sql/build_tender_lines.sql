SELECT * FROM tender_lines
