SELECT event_date, pv_total, dau_total, CAST((20000 * CAST(pv_total AS BIGINT) + CAST(dau_total AS BIGINT)) // NULLIF(2 * CAST(dau_total AS BIGINT), 0) AS DOUBLE) / 10000 AS pv_per_uv, CAST((20000 * CAST(pv_total + cart_total + fav_total + buy_total AS BIGINT) + CAST(dau_total AS BIGINT)) // NULLIF(2 * CAST(dau_total AS BIGINT), 0) AS DOUBLE) / 10000 AS actions_per_user FROM global_day
