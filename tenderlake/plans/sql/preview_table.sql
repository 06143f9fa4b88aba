SELECT * FROM bid_lines ORDER BY bid_id, line_no LIMIT 5
