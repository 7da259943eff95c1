SELECT user_id, max(pv_cnt) AS max_daily_pv, CAST(sum(behavior_cnt) AS BIGINT) AS total_events, CAST(sum(buy_cnt) AS BIGINT) AS buy_cnt,
       CAST(count(*) AS BIGINT) AS active_days
FROM user_day GROUP BY 1 HAVING max(pv_cnt) >= 1000
