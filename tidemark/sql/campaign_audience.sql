WITH carts AS (
    SELECT user_id, item_id, 1512316799 AS closing
    FROM events e GROUP BY user_id, item_id
    HAVING count(*) FILTER (is_cart = 1) > 0
       AND coalesce(max(event_time) FILTER (is_buy = 1) < min(event_time) FILTER (is_cart = 1), true)
),
cart_values AS (
    SELECT c.user_id, count(*) AS n, sum(p.price_cents) AS cents
    FROM carts c ASOF LEFT JOIN known_prices p ON c.item_id = p.item_id AND c.closing >= p.valid_from
    GROUP BY c.user_id
),
categories AS (
    SELECT user_id, category_id FROM events GROUP BY user_id, category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1
),
hours AS (
    SELECT user_id, event_hour FROM events GROUP BY user_id, event_hour
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, event_hour) = 1
),
spent AS (SELECT user_id, sum(price_cents) AS cents FROM purchases GROUP BY user_id)
SELECT s.user_id, s.segment, t.user_type, CAST(coalesce(g.cents, 0) AS BIGINT) AS gmv_cents,
       coalesce(v.n, 0) AS open_cart_cnt, CAST(coalesce(v.cents, 0) AS BIGINT) AS open_cart_cents,
       c.category_id, h.event_hour AS contact_hour
FROM segments s JOIN tenure t USING (user_id) JOIN categories c USING (user_id) JOIN hours h USING (user_id)
LEFT JOIN spent g USING (user_id) LEFT JOIN cart_values v USING (user_id)
WHERE s.user_id NOT IN (SELECT user_id FROM user_day WHERE pv_cnt >= 1000)
