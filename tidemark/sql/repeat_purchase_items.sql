SELECT user_id, item_id, CAST(count(*) AS BIGINT) AS buy_cnt, min(event_time) AS first_buy_time, max(event_time) AS last_buy_time
FROM events WHERE behavior_type = 'buy' GROUP BY 1, 2 HAVING count(*) >= 2
