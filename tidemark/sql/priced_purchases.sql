SELECT user_id, item_id, category_id, event_time, event_date, price_cents FROM purchases
