SELECT * FROM feed_user_day
