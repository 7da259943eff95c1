SELECT user_id, item_id, category_id, behavior_type, time_stamp, arrival_ts,
       CASE WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR behavior_type IS NULL OR time_stamp IS NULL THEN 'incomplete'
            ELSE 'outside_window' END AS reason
FROM behavior_feed
WHERE user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR behavior_type IS NULL OR time_stamp IS NULL
   OR time_stamp NOT BETWEEN 1511539200 AND 1512316799
UNION ALL
SELECT user_id, item_id, category_id, behavior_type, time_stamp, arrival_ts, 'duplicate' FROM feed_ranked WHERE copy > 1
