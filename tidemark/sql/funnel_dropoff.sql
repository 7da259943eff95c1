WITH t AS (SELECT CAST(sum(pv_total) AS BIGINT) AS pv, CAST(sum(cart_total) + sum(fav_total) AS BIGINT) AS cf, CAST(sum(buy_total) AS BIGINT) AS buy FROM global_day),
s AS (
    SELECT 'pv' AS stage, pv AS value, CAST(NULL AS DOUBLE) AS step_rate, 0 AS pos FROM t
    UNION ALL SELECT 'cart_fav', cf, CAST((20000 * CAST(cf AS BIGINT) + CAST(pv AS BIGINT)) // NULLIF(2 * CAST(pv AS BIGINT), 0) AS DOUBLE) / 10000, 1 FROM t
    UNION ALL SELECT 'buy', buy, CAST((20000 * CAST(buy AS BIGINT) + CAST(cf AS BIGINT)) // NULLIF(2 * CAST(cf AS BIGINT), 0) AS DOUBLE) / 10000, 2 FROM t)
SELECT stage, value, step_rate, 1 - step_rate AS loss_rate,
       coalesce(pos > 0 AND step_rate = (SELECT min(step_rate) FROM s WHERE pos > 0), false) AS worst_step
FROM s
