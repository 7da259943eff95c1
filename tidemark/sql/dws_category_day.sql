SELECT category_id, event_date, pv_cnt, buy_cnt, CAST((20000 * CAST(buy_cnt AS BIGINT) + CAST(pv_cnt AS BIGINT)) // NULLIF(2 * CAST(pv_cnt AS BIGINT), 0) AS DOUBLE) / 10000 AS category_conversion_rate FROM category_day
