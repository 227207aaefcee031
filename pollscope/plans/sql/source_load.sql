WITH sizes(table_name, row_count) AS (
    SELECT 'app_users', count(*) FROM app_users
    UNION ALL SELECT 'attendance', count(*) FROM attendance
    UNION ALL SELECT 'class_groups', count(*) FROM class_groups
    UNION ALL SELECT 'schools', count(*) FROM schools
    UNION ALL SELECT 'questions', count(*) FROM questions
    UNION ALL SELECT 'topics', count(*) FROM topics
    UNION ALL SELECT 'question_sets', count(*) FROM question_sets
    UNION ALL SELECT 'question_pieces', count(*) FROM question_pieces
    UNION ALL SELECT 'vote_records', count(*) FROM vote_records
    UNION ALL SELECT 'point_history', count(*) FROM point_history
    UNION ALL SELECT 'account_logs', count(*) FROM account_logs
    UNION ALL SELECT 'promotions', count(*) FROM promotions
)
SELECT table_name, row_count, count(*)::INTEGER AS column_count
FROM sizes
JOIN information_schema.columns USING (table_name)
GROUP BY ALL
