-- builds on: choice_counts, accounts
SELECT (row_number() OVER (ORDER BY chosen_count DESC, chosen_user_id, point_owner))::INTEGER AS rank,
       chosen_user_id, point_owner, chosen_count, gender, school_type, friend_count
FROM choice_counts
LEFT JOIN accounts ON user_id = chosen_user_id
QUALIFY rank <= 10
