SELECT user_id, item_id, category_id, behavior_type, event_time, first_arrival_ts,
       CAST(floor((epoch_us(first_arrival_ts) - time_stamp * 1000000) / 1000000) AS BIGINT) AS delay_seconds
FROM feed_events WHERE epoch_us(first_arrival_ts) - time_stamp * 1000000 >= CAST(3601000000 AS BIGINT)
