WITH e AS (
    SELECT *, epoch_us(first_arrival_ts) <= (time_stamp - (time_stamp + 28800) % 3600 + 3600 + 7200) * 1000000 AS on_time FROM feed_events)
SELECT event_date, event_hour,
       CAST(coalesce(sum(is_pv) FILTER (WHERE on_time), 0) AS BIGINT) AS pv_cnt,
       CAST(coalesce(sum(is_fav + is_cart) FILTER (WHERE on_time), 0) AS BIGINT) AS fav_cart_cnt,
       CAST(coalesce(sum(is_buy) FILTER (WHERE on_time), 0) AS BIGINT) AS buy_cnt,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_cnt
FROM e GROUP BY 1, 2 HAVING count(*) FILTER (WHERE on_time) > 0
