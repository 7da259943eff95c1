WITH t AS (SELECT category_id, CAST(sum(pv_cnt) AS BIGINT) AS pv_cnt, CAST(sum(buy_cnt) AS BIGINT) AS buy_cnt FROM category_day GROUP BY 1),
s AS (SELECT count(*) AS n, sum(pv_cnt) AS pv, sum(buy_cnt) AS buy FROM t)
SELECT category_id, pv_cnt, buy_cnt, CAST((20000 * CAST(buy_cnt AS BIGINT) + CAST(pv_cnt AS BIGINT)) // NULLIF(2 * CAST(pv_cnt AS BIGINT), 0) AS DOUBLE) / 10000 AS category_conversion_rate
FROM t, s
WHERE s.pv > 0 AND pv_cnt > 0 AND CAST(pv_cnt AS HUGEINT) * s.n >= s.pv AND CAST(buy_cnt AS HUGEINT) * s.pv < CAST(s.buy AS HUGEINT) * pv_cnt
