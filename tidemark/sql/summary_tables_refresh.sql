SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'dws_user_day' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM user_day
    UNION ALL SELECT 'dws_global_day', count(*) FROM global_day
    UNION ALL SELECT 'dws_item_day', count(*) FROM item_day
    UNION ALL SELECT 'dws_category_day', count(*) FROM category_day
    UNION ALL SELECT 'dws_hour_day', count(*) FROM hour_day
    UNION ALL SELECT 'dws_user_lifecycle', count(*) FROM lifecycle
    UNION ALL SELECT 'dws_user_retention_base', count(*) FROM retention_base
) t
