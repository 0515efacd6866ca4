SELECT file_id,
       count(csv.line_no) AS n_lines,
       count(*) FILTER (regexp_full_match(raw_line, '\s*')) AS n_blank,
       count(*) FILTER (len(fields) != 4 AND NOT regexp_full_match(raw_line, '\s*')) AS n_malformed,
       count(*) FILTER (len(fields) = 4 AND day IS NULL) AS n_undated,
       count(day) AS n_accepted,
       count(day) FILTER (uv_index IS NULL) AS n_no_uv,
       count(day) FILTER (lat IS NULL OR lon IS NULL) AS n_no_position,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT DISTINCT file_id FROM reading_lines)
LEFT JOIN csv_lines csv USING (file_id)
LEFT JOIN delivered USING (file_id, line_no)
GROUP BY file_id
