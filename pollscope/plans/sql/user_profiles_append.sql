-- builds on: user_profiles
SELECT user_id, created_at, school_id, friend_count,
       CASE WHEN created_at::DATE <= DATE '2023-04-30' THEN DATE '2023-04-30'
            WHEN created_at::DATE <= DATE '2023-05-01' THEN DATE '2023-05-01'
            ELSE DATE '2024-05-31'
       END AS loaded_on
FROM user_profiles
WHERE created_at::DATE <= DATE '2024-05-31'
