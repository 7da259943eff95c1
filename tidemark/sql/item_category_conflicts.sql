WITH p AS (SELECT item_id, category_id, CAST(count(*) AS BIGINT) AS event_cnt FROM events GROUP BY 1, 2),
n AS (SELECT item_id, CAST(count(*) AS BIGINT) AS category_cnt FROM p GROUP BY 1 HAVING count(*) >= 2)
SELECT item_id, category_id, event_cnt, category_cnt FROM p JOIN n USING (item_id)
