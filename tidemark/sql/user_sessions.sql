WITH g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1800 THEN 1 ELSE 0 END AS nw
           FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, CAST(count(*) AS BIGINT) AS event_cnt,
       CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt
FROM s GROUP BY user_id, sid
