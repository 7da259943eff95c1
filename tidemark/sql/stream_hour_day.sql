SELECT event_date, event_hour, CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_fav) + sum(is_cart) AS BIGINT) AS fav_cart_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt
FROM feed_events GROUP BY 1, 2
