SELECT b.login_date AS event_date, CAST(count(*) FILTER (WHERE l.first_active_date = b.login_date) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE l.first_active_date < b.login_date) AS BIGINT) AS returning_users
FROM retention_base b JOIN lifecycle l USING (user_id) GROUP BY 1
