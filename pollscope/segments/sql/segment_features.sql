-- builds on: total_users, user_activity_split
WITH active AS (
    SELECT * FROM total_users JOIN user_activity_split USING (user_id) WHERE state = 'active'
),
logged AS (
    SELECT user_id, feature, ln(1 + raw) AS x
    FROM active UNPIVOT (raw FOR feature IN (
        attendance_date_count, pending_chat, friend_count, vote_cnt, buy_cnt, chosen_cnt, pointuse_cnt
    ))
    UNION ALL
    SELECT user_id, 'ban_status_' || status, ln(1 + (ban_status = status)::INTEGER)
    FROM (SELECT *, unnest((SELECT list(DISTINCT ban_status) FROM active)) AS status FROM active)
)
SELECT user_id, feature,
       CASE WHEN min(x) OVER w = max(x) OVER w THEN 0 ELSE (x - avg(x) OVER w) / stddev_pop(x) OVER w END AS value
FROM logged
WINDOW w AS (PARTITION BY feature)
