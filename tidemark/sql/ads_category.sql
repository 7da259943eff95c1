WITH c AS (SELECT category_id, CAST(sum(pv_cnt) AS BIGINT) AS pv_cnt, CAST(sum(buy_cnt) AS BIGINT) AS buy_cnt FROM category_day GROUP BY category_id)
SELECT category_id, pv_cnt, buy_cnt, CAST((20000 * CAST(buy_cnt AS BIGINT) + CAST((SELECT sum(buy_cnt) FROM c) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(buy_cnt) FROM c) AS BIGINT), 0) AS DOUBLE) / 10000 AS buy_share FROM c
