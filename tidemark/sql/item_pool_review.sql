SELECT item_id, pv_cnt, buy_cnt, gmv_cents,
       CASE WHEN gmv_before * 100 < gmv_all * 80 THEN 'A' WHEN gmv_before * 100 < gmv_all * 95 THEN 'B' ELSE 'C' END AS gmv_class,
       CASE WHEN pv_before * 100 < pv_all * 80 THEN 'A' WHEN pv_before * 100 < pv_all * 95 THEN 'B' ELSE 'C' END AS traffic_class
FROM (
    SELECT *, sum(gmv_cents) OVER () AS gmv_all, sum(pv_cnt) OVER () AS pv_all,
           sum(gmv_cents) OVER (ORDER BY gmv_cents DESC, item_id) - gmv_cents AS gmv_before,
           sum(pv_cnt) OVER (ORDER BY pv_cnt DESC, item_id) - pv_cnt AS pv_before
    FROM (
        SELECT i.item_id, CAST(sum(i.pv_cnt) AS BIGINT) AS pv_cnt, CAST(sum(i.buy_cnt) AS BIGINT) AS buy_cnt,
               CAST(coalesce(any_value(g.gmv), 0) AS BIGINT) AS gmv_cents
        FROM item_day i LEFT JOIN (SELECT item_id, sum(price_cents) AS gmv FROM purchases GROUP BY item_id) g USING (item_id)
        GROUP BY i.item_id
    )
)
