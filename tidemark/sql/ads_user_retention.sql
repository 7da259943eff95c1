SELECT b.login_date AS base_date, CAST(count(*) AS BIGINT) AS active_users,
       CASE WHEN b.login_date + 1 <= DATE '2017-12-03' THEN CAST(count(d1.user_id) AS BIGINT) END AS retained_d1,
       CASE WHEN b.login_date + 1 <= DATE '2017-12-03' THEN CAST((20000 * CAST(count(d1.user_id) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 END AS retention_rate_d1,
       CASE WHEN b.login_date + 3 <= DATE '2017-12-03' THEN CAST(count(d3.user_id) AS BIGINT) END AS retained_d3,
       CASE WHEN b.login_date + 3 <= DATE '2017-12-03' THEN CAST((20000 * CAST(count(d3.user_id) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 END AS retention_rate_d3
FROM retention_base b
LEFT JOIN retention_base d1 ON d1.user_id = b.user_id AND d1.login_date = b.login_date + 1
LEFT JOIN retention_base d3 ON d3.user_id = b.user_id AND d3.login_date = b.login_date + 3
WHERE b.login_date <= DATE '2017-12-03'
GROUP BY b.login_date
