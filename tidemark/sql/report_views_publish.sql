SELECT view_name, CAST(position AS INTEGER) AS position, column_name FROM (VALUES
    ('ads_global_trend', 1, 'event_date'),
    ('ads_global_trend', 2, 'pv_total'),
    ('ads_global_trend', 3, 'dau_total'),
    ('ads_global_trend', 4, 'pv_per_uv'),
    ('ads_global_trend', 5, 'actions_per_user'),
    ('ads_user_retention', 1, 'base_date'),
    ('ads_user_retention', 2, 'active_users'),
    ('ads_user_retention', 3, 'retained_d1'),
    ('ads_user_retention', 4, 'retention_rate_d1'),
    ('ads_user_retention', 5, 'retained_d3'),
    ('ads_user_retention', 6, 'retention_rate_d3'),
    ('ads_behavior_trend', 1, 'event_date'),
    ('ads_behavior_trend', 2, 'pv_total'),
    ('ads_behavior_trend', 3, 'cart_total'),
    ('ads_behavior_trend', 4, 'fav_total'),
    ('ads_behavior_trend', 5, 'buy_total'),
    ('ads_conversion_funnel', 1, 'stage'),
    ('ads_conversion_funnel', 2, 'value'),
    ('ads_conversion_funnel', 3, 'conversion_rate'),
    ('ads_user_rfm_model', 1, 'segment'),
    ('ads_user_rfm_model', 2, 'user_cnt'),
    ('ads_user_rfm_model', 3, 'buy_cnt'),
    ('ads_user_rfm_model', 4, 'buys_per_user'),
    ('ads_user_source', 1, 'user_type'),
    ('ads_user_source', 2, 'user_cnt'),
    ('ads_user_source', 3, 'buy_cnt'),
    ('ads_user_source', 4, 'buys_per_user'),
    ('ads_category', 1, 'category_id'),
    ('ads_category', 2, 'pv_cnt'),
    ('ads_category', 3, 'buy_cnt'),
    ('ads_category', 4, 'buy_share'),
    ('ads_item', 1, 'item_id'),
    ('ads_item', 2, 'pv_cnt'),
    ('ads_item', 3, 'buy_cnt'),
    ('ads_item', 4, 'buy_share')
) AS v(view_name, position, column_name)
