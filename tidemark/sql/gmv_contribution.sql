SELECT breakdown, member, count(*) AS buy_cnt, count(*) - count(price_cents) AS unpriced_cnt,
       CAST(coalesce(sum(price_cents), 0) AS BIGINT) AS gmv_cents,
       CAST((coalesce(sum(price_cents), 0) * 20000 + total) // nullif(2 * total, 0) AS DOUBLE) / 10000 AS gmv_share
FROM (
    SELECT 'day' AS breakdown, CAST(event_date AS VARCHAR) AS member, price_cents FROM purchases
    UNION ALL SELECT 'category', CAST(category_id AS VARCHAR), price_cents FROM purchases
    UNION ALL SELECT 'item', CAST(item_id AS VARCHAR), price_cents FROM purchases
    UNION ALL SELECT 'segment', segment, price_cents FROM purchases JOIN segments USING (user_id)
    UNION ALL SELECT 'user_type', user_type, price_cents FROM purchases JOIN tenure USING (user_id)
), (SELECT CAST(sum(price_cents) AS HUGEINT) AS total FROM purchases)
GROUP BY breakdown, member, total
