SELECT event_date, event_hour, buy_cnt, unpriced_cnt, gmv_cents,
       CAST(sum(gmv_cents) OVER (PARTITION BY event_date ORDER BY event_hour) AS BIGINT) AS day_gmv_cents
FROM (
    SELECT event_date, event_hour, count(*) AS buy_cnt, count(*) - count(price_cents) AS unpriced_cnt,
           CAST(coalesce(sum(price_cents), 0) AS BIGINT) AS gmv_cents
    FROM feed_purchases GROUP BY event_date, event_hour
)
