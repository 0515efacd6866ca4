SELECT * EXCLUDE (line_no) FROM release_text
