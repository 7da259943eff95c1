WITH h AS (SELECT event_hour, CAST(sum(pv_cnt) AS BIGINT) AS pv_cnt, CAST(sum(fav_cart_cnt) AS BIGINT) AS fav_cart_cnt, CAST(sum(buy_cnt) AS BIGINT) AS buy_cnt FROM hour_day GROUP BY event_hour)
SELECT event_hour, pv_cnt, fav_cart_cnt, buy_cnt, CAST((20000 * CAST(pv_cnt AS BIGINT) + CAST((SELECT sum(pv_cnt) FROM h) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(pv_cnt) FROM h) AS BIGINT), 0) AS DOUBLE) / 10000 AS pv_share,
       CAST((20000 * CAST(buy_cnt AS BIGINT) + CAST((SELECT sum(buy_cnt) FROM h) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(buy_cnt) FROM h) AS BIGINT), 0) AS DOUBLE) / 10000 AS buy_share,
       CAST(1 + (SELECT count(*) FROM h h2 WHERE h2.pv_cnt > h.pv_cnt) AS INTEGER) AS pv_rank
FROM h
