SELECT * FROM bid_lines
