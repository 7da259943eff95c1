WITH flagged AS (
    SELECT user_id FROM user_day GROUP BY user_id HAVING max(pv_cnt) >= 1000
),
marked AS (
    SELECT u.*, f.user_id IS NOT NULL AS is_crawler
    FROM user_day u LEFT JOIN flagged f ON u.user_id = f.user_id
),
per_day AS (
    SELECT event_date,
           CAST(count(*) AS BIGINT) AS dau_total,
           CAST(count(*) FILTER (WHERE NOT is_crawler) AS BIGINT) AS dau_excl,
           CAST(sum(pv_cnt) AS BIGINT) AS pv_total,
           CAST(sum(CASE WHEN is_crawler THEN 0 ELSE pv_cnt END) AS BIGINT) AS pv_excl,
           CAST(sum(buy_cnt) AS BIGINT) AS buy_total,
           CAST(sum(CASE WHEN is_crawler THEN 0 ELSE buy_cnt END) AS BIGINT) AS buy_excl
    FROM marked GROUP BY event_date
)
SELECT event_date, dau_total, dau_excl, pv_total, pv_excl, buy_total, buy_excl,
       CAST((20000 * CAST(buy_total AS BIGINT) + CAST(pv_total AS BIGINT)) // NULLIF(2 * CAST(pv_total AS BIGINT), 0) AS DOUBLE) / 10000 AS conversion_rate,
       CAST((20000 * CAST(buy_excl AS BIGINT) + CAST(pv_excl AS BIGINT)) // NULLIF(2 * CAST(pv_excl AS BIGINT), 0) AS DOUBLE) / 10000 AS conversion_rate_excl,
       CAST((20000 * CAST((pv_total - pv_excl) AS BIGINT) + CAST(pv_total AS BIGINT)) // NULLIF(2 * CAST(pv_total AS BIGINT), 0) AS DOUBLE) / 10000 AS crawler_pv_share
FROM per_day
