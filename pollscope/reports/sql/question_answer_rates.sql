-- builds on: question_impressions
WITH texts AS (
    SELECT question_text, count(*) AS shown_count, sum(is_voted) / count(*) AS answer_rate
    FROM question_impressions
    GROUP BY ALL
),
ranked AS (
    SELECT 'shown' AS ranking, (row_number() OVER (ORDER BY shown_count DESC, question_text))::INTEGER AS rank, *
    FROM texts
    UNION ALL
    SELECT 'rate', (row_number() OVER (ORDER BY answer_rate DESC, shown_count DESC, question_text))::INTEGER, *
    FROM texts
)
SELECT * FROM ranked WHERE rank <= 20
