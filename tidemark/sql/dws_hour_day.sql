SELECT * FROM hour_day
