SELECT 'ads_conversion_funnel' AS view_name, label, total FROM (
    SELECT unnest([{'label': '浏览(PV)', 'total': sum(is_pv)}, {'label': '收藏/加购(Cart+Fav)', 'total': sum(is_cart + is_fav)},
                   {'label': '购买(Buy)', 'total': sum(is_buy)}], recursive := true) FROM events
)
UNION ALL
SELECT 'ads_user_rfm_model', map {'key_value': '重要价值用户', 'key_develop': '重要发展用户', 'key_retain': '重要保持用户',
    'key_win_back': '重要挽留用户', 'general_value': '一般价值用户', 'general_develop': '一般发展用户',
    'general_retain': '一般保持用户', 'churned': '流失用户'}[segment], count(*) FROM segments GROUP BY segment
UNION ALL
SELECT 'ads_user_source', CASE user_type WHEN 'existing' THEN '老用户(存量)' ELSE '新用户(增量)' END, count(*) FROM tenure GROUP BY user_type
