-- builds on: question_categories
WITH per_question AS (
    SELECT v.chosen_user_id AS user_id, c.category_nlp, v.question_id, count(*) AS votes
    FROM vote_records v
    JOIN questions q ON q.id = v.question_id
    JOIN question_categories c ON c.question = q.question_text
    WHERE v.chosen_user_id != v.user_id AND c.category_nlp IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT user_id, category_nlp, sum(votes)::BIGINT AS chosen_count,
       first(question_id ORDER BY votes DESC, question_id) AS question_id,
       sum(votes) / sum(sum(votes)) OVER (PARTITION BY user_id) AS share
FROM per_question
GROUP BY user_id, category_nlp
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY chosen_count DESC, category_nlp) = 1
