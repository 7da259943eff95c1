WITH c AS (SELECT user_id, item_id, min(event_time) AS first_cart_time FROM events WHERE behavior_type = 'cart' GROUP BY 1, 2)
SELECT c.user_id, c.item_id, c.first_cart_time, min(e.event_time) AS first_buy_time,
       CAST(epoch(min(e.event_time)) - epoch(c.first_cart_time) AS BIGINT) AS latency_seconds
FROM c JOIN events e ON e.user_id = c.user_id AND e.item_id = c.item_id AND e.behavior_type = 'buy' AND e.event_time >= c.first_cart_time
GROUP BY 1, 2, 3
