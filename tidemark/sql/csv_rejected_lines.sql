WITH lines AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM log_lines)
SELECT file_name, line_no, line, CASE WHEN body = '' THEN 'blank' ELSE 'field_count' END AS reason
FROM lines WHERE body = '' OR len(string_split(body, ',')) <> 5
