WITH lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(1, 9)),
c AS (SELECT first_active_date AS cohort_date, count(*) AS cohort_size FROM lifecycle GROUP BY 1),
x AS (SELECT l.first_active_date AS cohort_date, g.lag, count(b.user_id) AS retained
      FROM lifecycle l CROSS JOIN lags g
      LEFT JOIN retention_base b ON b.user_id = l.user_id AND b.login_date = l.first_active_date + g.lag
      GROUP BY 1, 2)
SELECT cohort_date, lag, CAST(cohort_size AS BIGINT) AS cohort_size,
       CASE WHEN cohort_date + lag <= DATE '2017-12-03' THEN CAST(retained AS BIGINT) END AS retained,
       CASE WHEN cohort_date + lag <= DATE '2017-12-03' THEN CAST((20000 * CAST(retained AS BIGINT) + CAST(cohort_size AS BIGINT)) // NULLIF(2 * CAST(cohort_size AS BIGINT), 0) AS DOUBLE) / 10000 END AS retention_rate
FROM x JOIN c USING (cohort_date)
