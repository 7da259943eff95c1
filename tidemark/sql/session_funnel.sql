WITH g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1800 THEN 1 ELSE 0 END AS nw
           FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
sess AS (SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, CAST(count(*) AS BIGINT) AS event_cnt,
       CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt, CAST(sum(is_cart) + sum(is_fav) AS BIGINT) AS intent_cnt
FROM s GROUP BY user_id, sid)
SELECT CAST(session_start AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS session_cnt,
       CAST(count(*) FILTER (WHERE pv_cnt > 0) AS BIGINT) AS viewing_sessions,
       CAST(count(*) FILTER (WHERE intent_cnt > 0) AS BIGINT) AS intent_sessions,
       CAST(count(*) FILTER (WHERE buy_cnt > 0) AS BIGINT) AS buying_sessions,
       CAST((20000 * CAST(count(*) FILTER (WHERE intent_cnt > 0) AS BIGINT) + CAST(count(*) FILTER (WHERE pv_cnt > 0) AS BIGINT)) // NULLIF(2 * CAST(count(*) FILTER (WHERE pv_cnt > 0) AS BIGINT), 0) AS DOUBLE) / 10000 AS intent_rate,
       CAST((20000 * CAST(count(*) FILTER (WHERE buy_cnt > 0) AS BIGINT) + CAST(count(*) FILTER (WHERE pv_cnt > 0) AS BIGINT)) // NULLIF(2 * CAST(count(*) FILTER (WHERE pv_cnt > 0) AS BIGINT), 0) AS DOUBLE) / 10000 AS buy_rate
FROM sess GROUP BY 1
