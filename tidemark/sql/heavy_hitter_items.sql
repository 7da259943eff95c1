WITH v AS (SELECT item_id, CAST(count(*) AS BIGINT) AS approx_pv_cnt FROM events WHERE is_pv = 1 GROUP BY item_id)
SELECT item_id, approx_pv_cnt FROM v WHERE approx_pv_cnt * 1000 >= (SELECT sum(approx_pv_cnt) FROM v)
