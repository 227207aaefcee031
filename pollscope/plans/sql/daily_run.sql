-- builds on: user_profiles, question_impressions, vote_points_daily, total_users, question_metrics_daily
SELECT 'user_profiles' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS id_count FROM user_profiles
UNION ALL SELECT 'question_impressions', count(*), count(DISTINCT user_id) FROM question_impressions
UNION ALL SELECT 'vote_points_daily', count(*), count(DISTINCT user_id) FROM vote_points_daily
UNION ALL SELECT 'total_users', count(*), count(DISTINCT user_id) FROM total_users
UNION ALL SELECT 'question_metrics_daily', count(*), count(DISTINCT question_id) FROM question_metrics_daily
