-- builds on: final_users
SELECT column_name, value
FROM (SELECT * FROM final_users UNION ALL BY NAME SELECT NULL AS user_id)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    attendance_count, pending_chat, friend_count, vote_cnt, buy_cnt, chosen_cnt, pointuse_cnt
))
