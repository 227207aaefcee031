-- builds on: total_users
SELECT user_id,
       CASE WHEN vote_cnt = 2786 THEN 'vote_outlier'
            WHEN pending_chat < 0 THEN 'negative_chat'
            WHEN ban_status = 'W' THEN 'withdrawn'
            WHEN friend_count = 0 THEN 'no_friends'
            WHEN vote_cnt + chosen_cnt + attendance_date_count > 0 THEN 'active'
            ELSE 'inactive'
       END AS state
FROM total_users
