-- builds on: metrics_per_text
SELECT category_nlp,
       (row_number() OVER (PARTITION BY category_nlp ORDER BY voted_users DESC, question_id))::INTEGER AS rank,
       question_id, question_text, voted_users, vote_rate
FROM metrics_per_text
QUALIFY rank <= 5
