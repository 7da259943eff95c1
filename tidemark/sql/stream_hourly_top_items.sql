WITH v AS (SELECT event_date, event_hour, item_id, CAST(count(*) AS BIGINT) AS pv_cnt FROM feed_events WHERE is_pv = 1 GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY event_date, event_hour ORDER BY pv_cnt DESC) AS INTEGER) AS view_rank FROM v)
SELECT * FROM r WHERE view_rank <= 5
