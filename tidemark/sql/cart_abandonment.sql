WITH p AS (SELECT user_id, item_id, min(event_time) FILTER (WHERE behavior_type = 'cart') AS first_cart_time,
                  CAST(count(*) FILTER (WHERE behavior_type = 'cart') AS BIGINT) AS cart_cnt, max(event_time) AS last_seen_time
           FROM events GROUP BY 1, 2)
SELECT * FROM p WHERE first_cart_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM events e WHERE e.user_id = p.user_id AND e.item_id = p.item_id AND e.behavior_type = 'buy' AND e.event_time >= p.first_cart_time)
