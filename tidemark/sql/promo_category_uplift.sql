SELECT category_id, promo_pv, base_pv, floor(promo_pv * 10000 / nullif(base_pv, 0) + 0.5) / 10000 AS pv_uplift,
       promo_buy, base_buy, floor(promo_buy * 10000 / nullif(base_buy, 0) + 0.5) / 10000 AS buy_uplift
FROM (
    SELECT c.category_id,
           CAST(coalesce(sum(c.pv_cnt) FILTER (c.event_date = r.promo_date), 0) AS BIGINT) AS promo_pv,
           CAST(coalesce(sum(c.pv_cnt) FILTER (c.event_date = r.base_date), 0) AS BIGINT) AS base_pv,
           CAST(coalesce(sum(c.buy_cnt) FILTER (c.event_date = r.promo_date), 0) AS BIGINT) AS promo_buy,
           CAST(coalesce(sum(c.buy_cnt) FILTER (c.event_date = r.base_date), 0) AS BIGINT) AS base_buy
    FROM category_day c
    JOIN (
        SELECT DISTINCT promo_date, promo_date - 7 AS base_date FROM promo_days WHERE phase = 'warm_up'
    ) r ON c.event_date IN (r.promo_date, r.base_date)
    WHERE r.base_date NOT IN (SELECT promo_date FROM promo_days)
      AND r.base_date >= DATE '2017-11-25' AND r.promo_date <= DATE '2017-12-03'
    GROUP BY c.category_id
)
