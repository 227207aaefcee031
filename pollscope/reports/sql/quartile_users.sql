-- builds on: total_users, friend_quartiles
SELECT total_users.*, quartile
FROM total_users
JOIN friend_quartiles USING (user_id)
