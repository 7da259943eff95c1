SELECT category_id, event_hour, CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt,
       CAST(count(DISTINCT user_id) FILTER (WHERE is_buy = 1) AS BIGINT) AS buyers, CAST((20000 * CAST(sum(is_buy) AS BIGINT) + CAST(sum(is_pv) AS BIGINT)) // NULLIF(2 * CAST(sum(is_pv) AS BIGINT), 0) AS DOUBLE) / 10000 AS conversion_rate
FROM events GROUP BY 1, 2
