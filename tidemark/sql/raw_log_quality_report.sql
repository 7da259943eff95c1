WITH g AS (
    SELECT user_id, item_id, category_id, lower(behavior_type) AS bt, time_stamp, count(*) AS n,
           user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior_type IS NOT NULL AND time_stamp IS NOT NULL AS is_full,
           time_stamp BETWEEN 1511539200 AND 1512316799 AS inside
    FROM behavior_log GROUP BY ALL
)
SELECT * FROM (
    SELECT 'total_rows' AS "check", CAST(sum(n) AS BIGINT) AS row_count FROM g
    UNION ALL SELECT 'null_user_id', CAST(coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS BIGINT) FROM g
    UNION ALL SELECT 'null_item_id', CAST(coalesce(sum(n) FILTER (WHERE item_id IS NULL), 0) AS BIGINT) FROM g
    UNION ALL SELECT 'null_category_id', CAST(coalesce(sum(n) FILTER (WHERE category_id IS NULL), 0) AS BIGINT) FROM g
    UNION ALL SELECT 'null_behavior_type', CAST(coalesce(sum(n) FILTER (WHERE bt IS NULL), 0) AS BIGINT) FROM g
    UNION ALL SELECT 'null_time_stamp', CAST(coalesce(sum(n) FILTER (WHERE time_stamp IS NULL), 0) AS BIGINT) FROM g
    UNION ALL SELECT 'incomplete', CAST(coalesce(sum(n) FILTER (WHERE NOT is_full), 0) AS BIGINT) FROM g
    UNION ALL SELECT 'outside_window', CAST(coalesce(sum(n) FILTER (WHERE is_full AND NOT inside), 0) AS BIGINT) FROM g
    UNION ALL SELECT 'duplicate', CAST(coalesce(sum(n - 1) FILTER (WHERE is_full AND inside), 0) AS BIGINT) FROM g
    UNION ALL SELECT 'unknown_behavior', CAST(count(*) FILTER (WHERE is_full AND inside AND bt NOT IN ('pv', 'cart', 'fav', 'buy')) AS BIGINT) FROM g
    UNION ALL SELECT 'clean', CAST(count(*) FILTER (WHERE is_full AND inside) AS BIGINT) FROM g
) t
