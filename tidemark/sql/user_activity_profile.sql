SELECT user_id, CAST(count(DISTINCT event_date) AS BIGINT) AS active_days, CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_cart) AS BIGINT) AS cart_cnt,
       CAST(sum(is_fav) AS BIGINT) AS fav_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt, CAST(count(DISTINCT item_id) AS BIGINT) AS item_cnt,
       CAST(count(DISTINCT category_id) AS BIGINT) AS category_cnt, CAST(count(DISTINCT item_id) FILTER (WHERE is_buy = 1) AS BIGINT) AS bought_item_cnt
FROM events GROUP BY 1
