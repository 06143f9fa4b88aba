SELECT * FROM award_lines
