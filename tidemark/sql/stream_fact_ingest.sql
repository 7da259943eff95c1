SELECT user_id, item_id, category_id, behavior_type, event_time, event_date, event_hour, is_pv, is_cart, is_fav, is_buy, first_arrival_ts FROM feed_events
