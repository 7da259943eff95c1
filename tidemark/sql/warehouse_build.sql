SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'dwd_user_behavior_detail' AS table_name, count(*) AS row_count FROM events
    UNION ALL
    SELECT 'dws_user_day', count(*) FROM user_day
    UNION ALL SELECT 'dws_global_day', count(*) FROM global_day
    UNION ALL SELECT 'dws_item_day', count(*) FROM item_day
    UNION ALL SELECT 'dws_category_day', count(*) FROM category_day
    UNION ALL SELECT 'dws_hour_day', count(*) FROM hour_day
    UNION ALL SELECT 'dws_user_lifecycle', count(*) FROM lifecycle
    UNION ALL SELECT 'dws_user_retention_base', count(*) FROM retention_base
    UNION ALL SELECT 'ads_global_trend', count(*) FROM global_day
    UNION ALL SELECT 'ads_user_retention', count(*) FROM global_day
    UNION ALL SELECT 'ads_behavior_trend', count(*) FROM global_day
    UNION ALL SELECT 'ads_conversion_funnel', 3
    UNION ALL SELECT 'ads_user_rfm_model', count(DISTINCT segment) FROM segments
    UNION ALL SELECT 'ads_user_source', count(DISTINCT user_type) FROM tenure
    UNION ALL SELECT 'ads_category', count(DISTINCT category_id) FROM category_day
    UNION ALL SELECT 'ads_item', least(10, count(DISTINCT item_id)) FROM item_day
) t
