WITH b AS (
    SELECT CASE WHEN d < 60 THEN 'lt_1m' WHEN d < 3600 THEN '1m_1h' WHEN d < 86400 THEN '1h_1d' ELSE 'ge_1d' END AS delay_bucket
    FROM (SELECT (epoch_us(arrival_ts) - time_stamp * 1000000) / 1000000.0 AS d FROM behavior_feed WHERE time_stamp IS NOT NULL) x),
c AS (SELECT delay_bucket, CAST(count(*) AS BIGINT) AS msg_cnt FROM b GROUP BY 1)
SELECT delay_bucket, msg_cnt, CAST((20000 * CAST(msg_cnt AS BIGINT) + CAST((SELECT sum(msg_cnt) FROM c) AS BIGINT)) // NULLIF(2 * CAST((SELECT sum(msg_cnt) FROM c) AS BIGINT), 0) AS DOUBLE) / 10000 AS msg_share FROM c
