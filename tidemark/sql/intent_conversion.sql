WITH p AS (
    SELECT user_id, item_id, min(event_time) FILTER (WHERE behavior_type IN ('cart', 'fav')) AS fi,
           max(event_time) FILTER (WHERE behavior_type = 'buy') AS lb
    FROM events GROUP BY user_id, item_id),
c AS (SELECT fi IS NOT NULL AS has_intent, CASE WHEN fi IS NOT NULL THEN coalesce(lb >= fi, false) ELSE lb IS NOT NULL END AS conv FROM p)
SELECT has_intent, CAST(count(*) AS BIGINT) AS pair_cnt, CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS converted_cnt,
       CAST((20000 * CAST(count(*) FILTER (WHERE conv) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 AS conversion_rate
FROM c GROUP BY has_intent
