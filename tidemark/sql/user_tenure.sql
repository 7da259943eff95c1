SELECT user_id, total_buy_cnt, user_type FROM tenure
