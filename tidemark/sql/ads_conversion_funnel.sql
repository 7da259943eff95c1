SELECT stage, value, CASE WHEN stage = 'pv' THEN NULL ELSE CAST((20000 * CAST(value AS BIGINT) + CAST(pv AS BIGINT)) // NULLIF(2 * CAST(pv AS BIGINT), 0) AS DOUBLE) / 10000 END AS conversion_rate
FROM (
    SELECT 'pv' AS stage, CAST(sum(pv_total) AS BIGINT) AS value, CAST(sum(pv_total) AS BIGINT) AS pv FROM global_day
    UNION ALL SELECT 'cart_fav', CAST(sum(cart_total) + sum(fav_total) AS BIGINT), CAST(sum(pv_total) AS BIGINT) FROM global_day
    UNION ALL SELECT 'buy', CAST(sum(buy_total) AS BIGINT), CAST(sum(pv_total) AS BIGINT) FROM global_day
) t
