SELECT event_date, pv_total, dau_total, cart_total, fav_total, buy_total, CAST((20000 * CAST(pv_total AS BIGINT) + CAST(dau_total AS BIGINT)) // NULLIF(2 * CAST(dau_total AS BIGINT), 0) AS DOUBLE) / 10000 AS pv_per_uv, CAST((20000 * CAST(buy_total AS BIGINT) + CAST(pv_total AS BIGINT)) // NULLIF(2 * CAST(pv_total AS BIGINT), 0) AS DOUBLE) / 10000 AS conversion_rate FROM global_day
