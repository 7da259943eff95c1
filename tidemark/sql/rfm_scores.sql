SELECT user_id, total_buy_cnt, r_high, f_high, m_high FROM rfm
