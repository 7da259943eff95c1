SELECT user_id, item_id, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM (
        SELECT i.user_id, r.related_id AS item_id, round(sum(r.similarity), 8) AS score
        FROM interests i JOIN related r USING (item_id)
        WHERE NOT EXISTS (FROM interests own WHERE own.user_id = i.user_id AND own.item_id = r.related_id)
        GROUP BY i.user_id, r.related_id
    )
) WHERE rank <= 10
