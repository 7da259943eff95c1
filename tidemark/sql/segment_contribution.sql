WITH m AS (SELECT segment, CAST(count(*) AS BIGINT) AS user_cnt, CAST(sum(total_buy_cnt) AS BIGINT) AS buy_cnt FROM segments GROUP BY segment)
SELECT segment, user_cnt, buy_cnt, CAST((20000 * CAST(user_cnt AS BIGINT) + CAST((SELECT sum(user_cnt) FROM m) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(user_cnt) FROM m) AS BIGINT), 0) AS DOUBLE) / 10000 AS user_share,
       CAST((20000 * CAST(buy_cnt AS BIGINT) + CAST((SELECT sum(buy_cnt) FROM m) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(buy_cnt) FROM m) AS BIGINT), 0) AS DOUBLE) / 10000 AS buy_share
FROM m
