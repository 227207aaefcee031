-- builds on: question_impressions
WITH counts AS (
    SELECT question_text, sum(is_voted)::BIGINT AS vote_count, sum(is_skipped)::BIGINT AS skip_count,
           count(*) AS total_count
    FROM question_impressions
    GROUP BY ALL
),
ranked AS (
    SELECT 'votes' AS ranking, (row_number() OVER (ORDER BY vote_count DESC, question_text))::INTEGER AS rank, *
    FROM counts
    UNION ALL
    SELECT 'skips', (row_number() OVER (ORDER BY skip_count DESC, question_text))::INTEGER, *
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
