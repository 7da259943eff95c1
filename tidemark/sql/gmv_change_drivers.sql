SELECT event_date, gmv_cents, gmv_cents - g0 AS gmv_change,
       CASE WHEN complete THEN weight * ln(dau_total / d0) END AS users_effect,
       CASE WHEN complete THEN weight * ln((pv_total / dau_total) / (p0 / d0)) END AS depth_effect,
       CASE WHEN complete THEN weight * ln((buy_total / pv_total) / (b0 / p0)) END AS conversion_effect,
       CASE WHEN complete THEN weight * ln((gmv_cents / buy_total) / (g0 / b0)) END AS value_effect
FROM (
    SELECT n.*, o.gmv_cents AS g0, o.dau_total AS d0, o.pv_total AS p0, o.buy_total AS b0,
           coalesce(least(n.gmv_cents, n.pv_total, n.buy_total, o.gmv_cents, o.pv_total, o.buy_total) > 0
                    AND o.gmv_cents IS NOT NULL, false) AS complete,
           CASE WHEN n.gmv_cents = o.gmv_cents THEN n.gmv_cents
                WHEN n.gmv_cents > 0 AND o.gmv_cents > 0
                THEN (n.gmv_cents - o.gmv_cents) / ln(n.gmv_cents / o.gmv_cents) END AS weight
    FROM day_gmv n LEFT JOIN day_gmv o ON o.event_date = n.event_date - 1
)
