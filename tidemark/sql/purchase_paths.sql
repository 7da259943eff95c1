SELECT path, count(*) AS pair_cnt,
       CAST((count(*) * 20000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) AS DOUBLE) / 10000 AS pair_share,
       median(seconds) AS median_seconds
FROM (
    SELECT user_id, item_id, string_agg(behavior_type, '>' ORDER BY started, place) AS path, max(buy) - min(started) AS seconds
    FROM (
        SELECT user_id, item_id, behavior_type, min(time_stamp) AS started, any_value(buy) AS buy,
               list_position(['pv', 'fav', 'cart', 'buy'], behavior_type) AS place
        FROM events JOIN (SELECT user_id, item_id, min(time_stamp) AS buy FROM events WHERE is_buy = 1 GROUP BY ALL) USING (user_id, item_id)
        WHERE time_stamp <= buy AND behavior_type IN ('pv', 'fav', 'cart', 'buy')
        GROUP BY user_id, item_id, behavior_type
    ) GROUP BY user_id, item_id
) GROUP BY path
