clean_events AS (
    SELECT DISTINCT user_id, item_id, category_id, lower(behavior_type) AS behavior_type, time_stamp
    FROM behavior_log
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND behavior_type IS NOT NULL AND time_stamp BETWEEN 1511539200 AND 1512316799
),
events AS (
    SELECT user_id, item_id, category_id, behavior_type, time_stamp,
           make_timestamp((time_stamp + 28800) * 1000000) AS event_time,
           CAST(make_timestamp((time_stamp + 28800) * 1000000) AS DATE) AS event_date,
           CAST(hour(make_timestamp((time_stamp + 28800) * 1000000)) AS INTEGER) AS event_hour,
           CAST(behavior_type = 'pv' AS TINYINT) AS is_pv,
           CAST(behavior_type = 'cart' AS TINYINT) AS is_cart,
           CAST(behavior_type = 'fav' AS TINYINT) AS is_fav,
           CAST(behavior_type = 'buy' AS TINYINT) AS is_buy
    FROM clean_events
),
user_day AS (
    SELECT user_id, event_date,
           CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_cart) AS BIGINT) AS cart_cnt,
           CAST(sum(is_fav) AS BIGINT) AS fav_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt,
           CAST(count(*) AS BIGINT) AS behavior_cnt
    FROM events GROUP BY user_id, event_date
),
global_day AS (
    SELECT event_date, CAST(sum(pv_cnt) AS BIGINT) AS pv_total, CAST(count(*) AS BIGINT) AS dau_total,
           CAST(sum(cart_cnt) AS BIGINT) AS cart_total, CAST(sum(fav_cnt) AS BIGINT) AS fav_total,
           CAST(sum(buy_cnt) AS BIGINT) AS buy_total
    FROM user_day GROUP BY event_date
),
item_day AS (
    SELECT item_id, event_date, CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt
    FROM events GROUP BY item_id, event_date
),
category_day AS (
    SELECT category_id, event_date, CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt
    FROM events GROUP BY category_id, event_date
),
hour_day AS (
    SELECT event_date, event_hour, CAST(sum(is_pv) AS BIGINT) AS pv_cnt,
           CAST(sum(is_fav) + sum(is_cart) AS BIGINT) AS fav_cart_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt
    FROM events GROUP BY event_date, event_hour
),
lifecycle AS (
    SELECT user_id, min(event_date) AS first_active_date, max(event_date) AS last_active_date,
           CAST(sum(behavior_cnt) AS BIGINT) AS total_behavior_cnt, CAST(sum(buy_cnt) AS BIGINT) AS total_buy_cnt
    FROM user_day GROUP BY user_id
),
retention_base AS (
    SELECT DISTINCT user_id, event_date AS login_date FROM events
),
rfm AS (
    SELECT user_id, total_buy_cnt,
           DATE '2017-12-03' - last_active_date <= 1 AS r_high,
           CAST(total_behavior_cnt AS HUGEINT) * (SELECT count(*) FROM lifecycle) >= (SELECT sum(total_behavior_cnt) FROM lifecycle) AS f_high,
           CAST(total_buy_cnt AS HUGEINT) * (SELECT count(*) FROM lifecycle) >= (SELECT sum(total_buy_cnt) FROM lifecycle) AS m_high
    FROM lifecycle
),
segments AS (
    SELECT user_id, total_buy_cnt,
           CASE WHEN r_high AND f_high AND m_high THEN 'key_value'
                WHEN r_high AND NOT f_high AND m_high THEN 'key_develop'
                WHEN NOT r_high AND f_high AND m_high THEN 'key_retain'
                WHEN NOT r_high AND NOT f_high AND m_high THEN 'key_win_back'
                WHEN r_high AND f_high AND NOT m_high THEN 'general_value'
                WHEN r_high AND NOT f_high AND NOT m_high THEN 'general_develop'
                WHEN NOT r_high AND f_high AND NOT m_high THEN 'general_retain'
                ELSE 'churned' END AS segment
    FROM rfm
),
tenure AS (
    SELECT user_id, total_buy_cnt,
           CASE WHEN first_active_date <= DATE '2017-11-27' THEN 'existing' ELSE 'new' END AS user_type
    FROM lifecycle
),
feed_ranked AS (
    SELECT *, lower(behavior_type) AS bt,
           row_number() OVER (PARTITION BY user_id, item_id, category_id, lower(behavior_type), time_stamp ORDER BY arrival_ts, behavior_type) AS copy
    FROM behavior_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND behavior_type IS NOT NULL AND time_stamp BETWEEN 1511539200 AND 1512316799
),
feed_events AS (
    SELECT user_id, item_id, category_id, bt AS behavior_type,
           make_timestamp((time_stamp + 28800) * 1000000) AS event_time,
           CAST(make_timestamp((time_stamp + 28800) * 1000000) AS DATE) AS event_date,
           CAST(hour(make_timestamp((time_stamp + 28800) * 1000000)) AS INTEGER) AS event_hour,
           CAST(bt = 'pv' AS TINYINT) AS is_pv, CAST(bt = 'cart' AS TINYINT) AS is_cart,
           CAST(bt = 'fav' AS TINYINT) AS is_fav, CAST(bt = 'buy' AS TINYINT) AS is_buy,
           arrival_ts AS first_arrival_ts, time_stamp
    FROM feed_ranked WHERE copy = 1
),
feed_user_day AS (
    SELECT user_id, event_date, CAST(sum(is_pv) AS BIGINT) AS pv_cnt, CAST(sum(is_cart) AS BIGINT) AS cart_cnt,
           CAST(sum(is_fav) AS BIGINT) AS fav_cnt, CAST(sum(is_buy) AS BIGINT) AS buy_cnt, CAST(count(*) AS BIGINT) AS behavior_cnt
    FROM feed_events GROUP BY user_id, event_date
),
feed_global_day AS (
    SELECT event_date, CAST(sum(pv_cnt) AS BIGINT) AS pv_total, CAST(count(*) AS BIGINT) AS dau_total,
           CAST(sum(cart_cnt) AS BIGINT) AS cart_total, CAST(sum(fav_cnt) AS BIGINT) AS fav_total, CAST(sum(buy_cnt) AS BIGINT) AS buy_total
    FROM feed_user_day GROUP BY event_date
),
known_prices AS (
    SELECT DISTINCT item_id, valid_from, price_cents FROM item_prices WHERE price_cents IS NOT NULL
),
purchases AS (
    SELECT e.user_id, e.item_id, e.category_id, e.event_time, e.event_date, p.price_cents
    FROM (SELECT * FROM events WHERE is_buy = 1) e
    ASOF LEFT JOIN known_prices p ON e.item_id = p.item_id AND e.time_stamp >= p.valid_from
),
feed_purchases AS (
    SELECT e.event_date, e.event_hour, p.price_cents
    FROM (SELECT * FROM feed_events WHERE is_buy = 1) e
    ASOF LEFT JOIN known_prices p ON e.item_id = p.item_id AND e.time_stamp >= p.valid_from
),
interests AS (
    SELECT DISTINCT user_id, item_id FROM events
    WHERE is_cart + is_fav + is_buy > 0
      AND user_id NOT IN (SELECT user_id FROM user_day WHERE pv_cnt >= 1000)
),
fans AS (
    SELECT item_id, count(*) AS users FROM interests GROUP BY item_id
),
related AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_id) AS INTEGER) AS rank
    FROM (
        SELECT a.item_id, b.item_id AS related_id, count(*) AS common_users,
               count(*) / (any_value(fa.users) + any_value(fb.users) - count(*)) AS similarity
        FROM interests a JOIN interests b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        JOIN fans fa ON fa.item_id = a.item_id JOIN fans fb ON fb.item_id = b.item_id
        GROUP BY a.item_id, b.item_id
    )
    QUALIFY rank <= 20
),
day_gmv AS (
    SELECT g.*, CAST(coalesce((SELECT sum(price_cents) FROM purchases p WHERE p.event_date = g.event_date), 0) AS BIGINT) AS gmv_cents
    FROM global_day g
)
