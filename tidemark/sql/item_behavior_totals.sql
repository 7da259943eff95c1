SELECT item_id, CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_cart) AS BIGINT) AS cart_cnt, CAST(sum(is_fav) AS BIGINT) AS fav_cnt,
       CAST(sum(is_buy) AS BIGINT) AS buy_cnt, CAST(count(DISTINCT user_id) AS BIGINT) AS user_cnt,
       CAST(count(DISTINCT user_id) FILTER (WHERE is_buy = 1) AS BIGINT) AS buyer_cnt, CAST((20000 * CAST(sum(is_buy) AS BIGINT) + CAST(sum(is_pv) AS BIGINT)) // NULLIF(2 * CAST(sum(is_pv) AS BIGINT), 0) AS DOUBLE) / 10000 AS view_to_buy
FROM events GROUP BY 1
