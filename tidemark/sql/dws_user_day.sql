SELECT * FROM user_day
