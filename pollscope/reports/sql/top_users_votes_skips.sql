-- builds on: question_impressions, accounts
WITH counts AS (
    SELECT user_id, sum(is_voted)::BIGINT AS vote_count, sum(is_skipped)::BIGINT AS skip_count,
           count(*) AS total_count
    FROM question_impressions
    GROUP BY ALL
),
ranked AS (
    SELECT 'votes' AS ranking, (row_number() OVER (ORDER BY vote_count DESC, user_id))::INTEGER AS rank, *
    FROM counts
    UNION ALL
    SELECT 'skips', (row_number() OVER (ORDER BY skip_count DESC, user_id))::INTEGER, *
    FROM counts
)
SELECT ranked.*, gender, school_type, friend_count, attendance_date_count
FROM ranked
LEFT JOIN accounts USING (user_id)
WHERE rank <= 10
