WITH d AS (
    SELECT g.*, CASE WHEN g.event_date IN (SELECT promo_date FROM promo_days WHERE phase IN ('warm_up', 'peak')) THEN 'promo'
                     WHEN dayofweek(g.event_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM global_day g)
SELECT day_type, CAST(count(*) AS BIGINT) AS day_cnt, CAST((20000 * CAST(sum(dau_total) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 AS avg_dau,
       CAST((20000 * CAST(sum(pv_total) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 AS avg_pv, CAST((20000 * CAST(sum(buy_total) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 AS avg_buy
FROM d GROUP BY day_type
