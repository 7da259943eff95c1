WITH u AS (SELECT user_id, min(event_time) AS first_seen_time, min(event_time) FILTER (WHERE behavior_type = 'buy') AS first_buy_time FROM events GROUP BY 1)
SELECT u.user_id, first_seen_time, first_buy_time, CAST(epoch(first_buy_time) - epoch(first_seen_time) AS BIGINT) AS delay_seconds,
       CAST((SELECT count(*) FROM events e WHERE e.user_id = u.user_id AND e.event_time < u.first_buy_time) AS BIGINT) AS events_before
FROM u WHERE first_buy_time IS NOT NULL
