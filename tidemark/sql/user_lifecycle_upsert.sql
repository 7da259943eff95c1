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
    FROM fields),
both_raw AS (
    SELECT user_id, item_id, category_id, behavior_type, time_stamp FROM behavior_log
    UNION ALL SELECT user_id, item_id, category_id, behavior_type, time_stamp FROM loaded),
both_clean AS (
    SELECT DISTINCT user_id, item_id, category_id, lower(behavior_type) AS behavior_type, time_stamp FROM both_raw
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND behavior_type IS NOT NULL AND time_stamp BETWEEN 1511539200 AND 1512316799),
both_events AS (
    SELECT user_id, CAST(make_timestamp((time_stamp + 28800) * 1000000) AS DATE) AS event_date, behavior_type FROM both_clean),
both_user_day AS (
    SELECT user_id, event_date,
           CAST(count(*) FILTER (WHERE behavior_type = 'pv') AS BIGINT) AS pv_cnt,
           CAST(count(*) FILTER (WHERE behavior_type = 'cart') AS BIGINT) AS cart_cnt,
           CAST(count(*) FILTER (WHERE behavior_type = 'fav') AS BIGINT) AS fav_cnt,
           CAST(count(*) FILTER (WHERE behavior_type = 'buy') AS BIGINT) AS buy_cnt,
           CAST(count(*) AS BIGINT) AS behavior_cnt
    FROM both_events GROUP BY user_id, event_date)
SELECT user_id, min(event_date) AS first_active_date, max(event_date) AS last_active_date,
       CAST(sum(behavior_cnt) AS BIGINT) AS total_behavior_cnt, CAST(sum(buy_cnt) AS BIGINT) AS total_buy_cnt
FROM both_user_day GROUP BY user_id
