WITH lines AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM log_lines),
split AS (SELECT *, string_split(body, ',') AS parts FROM lines),
fields AS (
    SELECT file_name, line_no,
           CASE WHEN parts[1] IN ('', '\N') THEN NULL ELSE parts[1] END AS f1,
           CASE WHEN parts[2] IN ('', '\N') THEN NULL ELSE parts[2] END AS f2,
           CASE WHEN parts[3] IN ('', '\N') THEN NULL ELSE parts[3] END AS f3,
           CASE WHEN parts[4] IN ('', '\N') THEN NULL ELSE parts[4] END AS f4,
           CASE WHEN parts[5] IN ('', '\N') THEN NULL ELSE parts[5] END AS f5
    FROM split WHERE body <> '' AND len(parts) = 5),
loaded AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS category_id,
           f4 AS behavior_type,
           CASE WHEN regexp_full_match(f5, '-?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END AS time_stamp
    FROM fields)
SELECT * FROM loaded
