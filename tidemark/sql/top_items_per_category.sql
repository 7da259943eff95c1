WITH p AS (SELECT category_id, item_id, CAST(sum(is_buy) AS BIGINT) AS buy_cnt, CAST(sum(is_pv) AS BIGINT) AS pv_cnt FROM events GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category_id ORDER BY buy_cnt DESC) AS INTEGER) AS buy_rank FROM p WHERE buy_cnt > 0)
SELECT category_id, item_id, buy_cnt, pv_cnt, buy_rank FROM r WHERE buy_rank <= 3
