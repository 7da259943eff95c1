SELECT CAST(count(*) AS BIGINT) AS user_cnt, CAST(sum(total_behavior_cnt) AS DOUBLE) / count(*) AS mean_actions,
       CAST(sum(lifecycle.total_buy_cnt) AS DOUBLE) / count(*) AS mean_buys,
       CAST(count(*) FILTER (WHERE f_high) AS BIGINT) AS f_high_cnt, CAST(count(*) FILTER (WHERE m_high) AS BIGINT) AS m_high_cnt
FROM rfm JOIN lifecycle USING (user_id)
