SELECT s.segment, t.user_type, CAST(count(*) AS BIGINT) AS user_cnt, CAST(sum(s.total_buy_cnt) AS BIGINT) AS buy_cnt,
       CAST((20000 * CAST(sum(s.total_buy_cnt) AS BIGINT) + CAST(count(*) AS BIGINT)) // NULLIF(2 * CAST(count(*) AS BIGINT), 0) AS DOUBLE) / 10000 AS buys_per_user
FROM segments s JOIN tenure t USING (user_id) GROUP BY 1, 2
