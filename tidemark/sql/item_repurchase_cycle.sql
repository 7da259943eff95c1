WITH b AS (SELECT user_id, item_id, category_id, event_time FROM events WHERE behavior_type = 'buy'),
g AS (SELECT category_id, CAST(epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_id, item_id ORDER BY event_time)) AS BIGINT) AS seconds FROM b)
SELECT category_id, CAST(count(*) AS BIGINT) AS repeat_cnt, CAST(quantile_cont(seconds, 0.5) AS DOUBLE) / 86400.0 AS median_days,
       avg(seconds) / 86400.0 AS mean_days
FROM g WHERE seconds IS NOT NULL GROUP BY category_id
