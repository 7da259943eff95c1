WITH t AS (SELECT item_id, CAST(sum(buy_cnt) AS BIGINT) AS b FROM item_day GROUP BY item_id),
h AS (SELECT b AS buy_cnt, CAST(count(*) AS BIGINT) AS item_cnt FROM t GROUP BY b)
SELECT buy_cnt, item_cnt,
       CAST((20000 * CAST((SELECT sum(item_cnt) FROM h h2 WHERE h2.buy_cnt >= h.buy_cnt) AS BIGINT) + CAST((SELECT count(*) FROM t) AS BIGINT)) // NULLIF(2 * CAST((SELECT count(*) FROM t) AS BIGINT), 0) AS DOUBLE) / 10000 AS cum_item_share,
       CAST((20000 * CAST((SELECT sum(item_cnt * buy_cnt) FROM h h2 WHERE h2.buy_cnt >= h.buy_cnt) AS BIGINT) + CAST((SELECT sum(b) FROM t) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(b) FROM t) AS BIGINT), 0) AS DOUBLE) / 10000 AS cum_buy_share
FROM h
