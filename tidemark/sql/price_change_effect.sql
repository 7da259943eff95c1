WITH steps AS (
    SELECT *, lag(price_cents) OVER (PARTITION BY item_id ORDER BY valid_from) AS old FROM known_prices
)
SELECT price_level, count(DISTINCT (item_id, changed)) AS change_cnt,
       CAST(count(*) FILTER (time_stamp < changed AND is_pv = 1) AS BIGINT) AS pv_before,
       CAST(count(*) FILTER (time_stamp < changed AND is_buy = 1) AS BIGINT) AS buy_before,
       CAST(coalesce(sum(paid) FILTER (time_stamp < changed), 0) AS BIGINT) AS gmv_before_cents,
       CAST(count(*) FILTER (time_stamp >= changed AND is_pv = 1) AS BIGINT) AS pv_after,
       CAST(count(*) FILTER (time_stamp >= changed AND is_buy = 1) AS BIGINT) AS buy_after,
       CAST(coalesce(sum(paid) FILTER (time_stamp >= changed), 0) AS BIGINT) AS gmv_after_cents
FROM (
    SELECT c.item_id, c.changed, c.price_level, e.time_stamp, e.is_pv, e.is_buy,
           CASE WHEN e.is_buy = 1 THEN (
               SELECT arg_max(p.price_cents, p.valid_from) FROM known_prices p WHERE p.item_id = e.item_id AND p.valid_from <= e.time_stamp
           ) END AS paid
    FROM (
        SELECT s.item_id, s.valid_from AS changed, s.price_cents * 10 // s.old * 10 AS price_level,
               least(86400, s.valid_from - 1511539200, 1512316800 - s.valid_from, min(abs(s.valid_from - o.valid_from))) AS span
        FROM steps s JOIN steps o ON s.item_id = o.item_id AND s.valid_from <> o.valid_from AND (o.old IS NULL OR o.old <> o.price_cents)
        WHERE s.old > 0 AND s.old <> s.price_cents
        GROUP BY s.item_id, s.valid_from, s.price_cents, s.old
    ) c
    LEFT JOIN (SELECT item_id, is_pv, is_buy, CAST(epoch(event_time) AS BIGINT) - 28800 AS time_stamp FROM events) e
      ON e.item_id = c.item_id AND e.time_stamp >= c.changed - c.span AND e.time_stamp < c.changed + c.span
    WHERE c.span > 0
)
GROUP BY price_level
