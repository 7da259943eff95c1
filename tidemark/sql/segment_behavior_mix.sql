SELECT s.segment, CAST(count(DISTINCT u.user_id) AS BIGINT) AS user_cnt, CAST(sum(u.pv_cnt) AS BIGINT) AS pv_cnt,
       CAST(sum(u.cart_cnt) AS BIGINT) AS cart_cnt, CAST(sum(u.fav_cnt) AS BIGINT) AS fav_cnt, CAST(sum(u.buy_cnt) AS BIGINT) AS buy_cnt,
       CAST((20000 * CAST(sum(u.pv_cnt) AS BIGINT) + CAST(count(DISTINCT u.user_id) AS BIGINT)) // NULLIF(2 * CAST(count(DISTINCT u.user_id) AS BIGINT), 0) AS DOUBLE) / 10000 AS pv_per_user
FROM segments s JOIN user_day u USING (user_id) GROUP BY 1
