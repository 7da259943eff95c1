WITH lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(1, 9)),
a AS (SELECT login_date, count(*) AS active_users FROM retention_base GROUP BY 1),
x AS (SELECT b.login_date, l.lag, count(d.user_id) AS retained
      FROM retention_base b CROSS JOIN lags l
      LEFT JOIN retention_base d ON d.user_id = b.user_id AND d.login_date = b.login_date + l.lag
      GROUP BY 1, 2)
SELECT x.login_date AS base_date, x.lag, CAST(a.active_users AS BIGINT) AS active_users,
       CASE WHEN x.login_date + x.lag <= DATE '2017-12-03' THEN CAST(retained AS BIGINT) END AS retained,
       CASE WHEN x.login_date + x.lag <= DATE '2017-12-03' THEN CAST((20000 * CAST(retained AS BIGINT) + CAST(a.active_users AS BIGINT)) // NULLIF(2 * CAST(a.active_users AS BIGINT), 0) AS DOUBLE) / 10000 END AS retention_rate
FROM x JOIN a USING (login_date)
