WITH g AS (SELECT login_date - lag(login_date) OVER (PARTITION BY user_id ORDER BY login_date) AS gap_days FROM retention_base),
c AS (SELECT CAST(gap_days AS INTEGER) AS gap_days, CAST(count(*) AS BIGINT) AS pair_cnt FROM g WHERE gap_days IS NOT NULL GROUP BY 1)
SELECT gap_days, pair_cnt, CAST((20000 * CAST(pair_cnt AS BIGINT) + CAST((SELECT sum(pair_cnt) FROM c) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(pair_cnt) FROM c) AS BIGINT), 0) AS DOUBLE) / 10000 AS pair_share FROM c
