WITH d AS (SELECT event_date, CAST(count(DISTINCT user_id) FILTER (WHERE is_pv = 1) AS BIGINT) AS viewers,
                  CAST(count(DISTINCT user_id) FILTER (WHERE is_cart = 1 OR is_fav = 1) AS BIGINT) AS intenders,
                  CAST(count(DISTINCT user_id) FILTER (WHERE is_buy = 1) AS BIGINT) AS buyers FROM events GROUP BY 1)
SELECT event_date, viewers, intenders, buyers, CAST((20000 * CAST(intenders AS BIGINT) + CAST(viewers AS BIGINT)) // NULLIF(2 * CAST(viewers AS BIGINT), 0) AS DOUBLE) / 10000 AS intent_rate, CAST((20000 * CAST(buyers AS BIGINT) + CAST(viewers AS BIGINT)) // NULLIF(2 * CAST(viewers AS BIGINT), 0) AS DOUBLE) / 10000 AS buy_rate FROM d
