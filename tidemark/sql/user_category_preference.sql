WITH p AS (SELECT user_id, category_id, CAST(count(*) AS BIGINT) AS event_cnt FROM events GROUP BY 1, 2),
m AS (SELECT user_id, max(event_cnt) AS top, sum(event_cnt) AS total FROM p GROUP BY 1)
SELECT p.user_id, category_id, event_cnt, CAST((20000 * CAST(event_cnt AS BIGINT) + CAST(total AS BIGINT)) // NULLIF(2 * CAST(total AS BIGINT), 0) AS DOUBLE) / 10000 AS share FROM p JOIN m ON p.user_id = m.user_id AND p.event_cnt = m.top
