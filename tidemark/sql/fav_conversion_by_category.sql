WITH f AS (SELECT user_id, item_id, min(event_time) AS ft FROM events WHERE behavior_type = 'fav' GROUP BY 1, 2),
fc AS (SELECT f.user_id, f.item_id, f.ft, (SELECT min(category_id) FROM events e WHERE e.user_id = f.user_id AND e.item_id = f.item_id AND e.behavior_type = 'fav' AND e.event_time = f.ft) AS category_id,
              EXISTS (SELECT 1 FROM events e WHERE e.user_id = f.user_id AND e.item_id = f.item_id AND e.behavior_type = 'buy' AND e.event_time >= f.ft) AS bought
       FROM f)
SELECT category_id, CAST(count(*) AS BIGINT) AS fav_pairs, CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS bought_pairs,
       CAST((20000 * CAST(count(*) FILTER (WHERE bought) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 AS conversion_rate
FROM fc GROUP BY 1
