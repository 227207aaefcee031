-- builds on: vote_points_all
WITH figures AS (
    SELECT question_id,
           sum(len([x FOR x IN delta_points IF x < 0]))::BIGINT AS use_count,
           sum(len([x FOR x IN delta_points IF x >= 0]))::BIGINT AS gain_count,
           coalesce(sum(list_sum([x FOR x IN delta_points IF x < 0])), 0)::BIGINT AS use_sum,
           count(DISTINCT user_id) AS voters
    FROM vote_points_all
    WHERE question_id IS NOT NULL
    GROUP BY question_id
)
SELECT ranking,
       (row_number() OVER (PARTITION BY ranking ORDER BY abs(value) DESC, question_id))::INTEGER AS rank,
       question_id, question_text, value
FROM figures UNPIVOT (value FOR ranking IN (use_count, gain_count, use_sum, voters))
LEFT JOIN questions ON questions.id = question_id
QUALIFY rank <= 10
