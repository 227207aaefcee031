-- builds on: metrics_per_text
SELECT category_nlp, count(*) FILTER (is_top) AS top_count, count(*) FILTER (NOT is_top) AS bottom_count,
       (row_number() OVER (ORDER BY count(*) DESC, category_nlp))::INTEGER AS position
FROM (
    (SELECT category_nlp, true AS is_top FROM metrics_per_text ORDER BY voted_users DESC, question_id LIMIT 10)
    UNION ALL
    (SELECT category_nlp, false FROM metrics_per_text ORDER BY voted_users, question_id LIMIT 10)
)
GROUP BY category_nlp
