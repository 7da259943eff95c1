SELECT CASE WHEN total_buy_cnt = 0 THEN '0' WHEN total_buy_cnt = 1 THEN '1' ELSE '2+' END AS buyer_bucket,
       CAST(count(*) AS BIGINT) AS user_cnt, CAST(sum(total_buy_cnt) AS BIGINT) AS buy_cnt,
       CAST((20000 * CAST(sum(total_buy_cnt) AS BIGINT) + CAST((SELECT sum(total_buy_cnt) FROM lifecycle) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(total_buy_cnt) FROM lifecycle) AS BIGINT), 0) AS DOUBLE) / 10000 AS buy_share
FROM lifecycle GROUP BY 1
