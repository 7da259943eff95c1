SELECT user_id, item_id, category_id, behavior_type, time_stamp,
       CASE WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR behavior_type IS NULL OR time_stamp IS NULL THEN 'incomplete'
            ELSE 'outside_window' END AS reason
FROM behavior_log
WHERE user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR behavior_type IS NULL OR time_stamp IS NULL
   OR time_stamp NOT BETWEEN 1511539200 AND 1512316799
UNION ALL
SELECT user_id, item_id, category_id, behavior_type, time_stamp, 'duplicate'
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id, category_id, lower(behavior_type), time_stamp ORDER BY behavior_type) AS copy
      FROM behavior_log
      WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior_type IS NOT NULL
        AND time_stamp BETWEEN 1511539200 AND 1512316799) r
WHERE copy > 1
