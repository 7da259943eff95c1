WITH t AS (SELECT event_date, CAST(count(*) AS BIGINT) AS dau, CAST(sum(pv_cnt) AS BIGINT) AS pv_total, CAST(sum(buy_cnt) AS BIGINT) AS buy_total,
                  CAST(count(*) FILTER (WHERE buy_cnt > 0) AS BIGINT) AS buyers FROM user_day GROUP BY 1),
n AS (SELECT first_active_date AS event_date, count(*) AS new_users FROM lifecycle GROUP BY 1),
r AS (SELECT b.login_date AS event_date,
             CASE WHEN b.login_date + 1 <= DATE '2017-12-03' THEN CAST((20000 * CAST(count(d.user_id) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 END AS retention_rate_d1
      FROM retention_base b LEFT JOIN retention_base d ON d.user_id = b.user_id AND d.login_date = b.login_date + 1 GROUP BY 1)
SELECT t.event_date, dau, pv_total, buy_total, buyers, CAST((20000 * CAST(buyers AS BIGINT) + CAST(dau AS BIGINT)) // NULLIF(2 * CAST(dau AS BIGINT), 0) AS DOUBLE) / 10000 AS buyer_rate,
       CAST(coalesce(new_users, 0) AS BIGINT) AS new_users, retention_rate_d1
FROM t LEFT JOIN n USING (event_date) LEFT JOIN r USING (event_date)
