WITH ends AS (
    SELECT user_id, friend_id, created_at FROM friend_links
    UNION ALL
    SELECT friend_id, user_id, created_at FROM friend_links
),
users AS (
    SELECT date_trunc('week', u.created_at)::DATE AS signup_week, count(DISTINCT e.friend_id) AS friends
    FROM app_users u
    LEFT JOIN ends e ON e.user_id = u.id AND e.friend_id != u.id AND e.created_at < u.created_at + INTERVAL 168 HOUR
    GROUP BY u.id, 1
)
SELECT signup_week, count(*) AS user_count, count(*) FILTER (friends >= 32) AS completed_count,
       completed_count / user_count AS completion_share
FROM users
GROUP BY 1
