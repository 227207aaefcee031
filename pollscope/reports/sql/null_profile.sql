WITH records(table_name, record) AS (
    SELECT 'app_users', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM app_users) t
    UNION ALL SELECT 'attendance', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM attendance) t
    UNION ALL SELECT 'class_groups', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM class_groups) t
    UNION ALL SELECT 'schools', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM schools) t
    UNION ALL SELECT 'questions', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM questions) t
    UNION ALL SELECT 'topics', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM topics) t
    UNION ALL SELECT 'question_sets', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM question_sets) t
    UNION ALL SELECT 'question_pieces', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM question_pieces) t
    UNION ALL SELECT 'vote_records', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM vote_records) t
    UNION ALL SELECT 'point_history', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM point_history) t
    UNION ALL SELECT 'account_logs', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM account_logs) t
    UNION ALL SELECT 'promotions', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM promotions) t
),
patterns AS (
    SELECT table_name, record, count(*) AS copies FROM records GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER ((record ->> column_name) = 'true'), 0)::BIGINT AS null_count,
       coalesce(sum(copies) FILTER (json_contains(record, 'true')), 0)::BIGINT AS incomplete_rows
FROM information_schema.columns
LEFT JOIN patterns USING (table_name)
WHERE table_name IN (
    'app_users', 'attendance', 'class_groups', 'schools', 'questions', 'topics', 'question_sets', 'question_pieces',
    'vote_records', 'point_history', 'account_logs', 'promotions'
)
GROUP BY 1, 2
