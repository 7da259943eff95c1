WITH d AS (SELECT first_active_date, CAST(count(*) AS BIGINT) AS new_users, CAST(count(*) FILTER (WHERE total_buy_cnt > 0) AS BIGINT) AS buyers FROM lifecycle GROUP BY 1)
SELECT first_active_date, new_users, CAST(sum(new_users) OVER (ORDER BY first_active_date) AS BIGINT) AS cumulative_users,
       buyers, CAST((20000 * CAST(buyers AS BIGINT) + CAST(new_users AS BIGINT)) // NULLIF(2 * CAST(new_users AS BIGINT), 0) AS DOUBLE) / 10000 AS buyer_rate
FROM d
