SELECT event_date, pv_total, cart_total, fav_total, buy_total FROM global_day
