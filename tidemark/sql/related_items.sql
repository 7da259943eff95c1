SELECT item_id, related_id, common_users, similarity, rank FROM related
