SELECT user_id, total_buy_cnt, segment FROM segments
