-- builds on: question_metrics_total
SELECT question_id, row_number() OVER (ORDER BY vote_rate, question_id) AS position,
       question_text, exposed_impressions, vote_rate
FROM question_metrics_total
WHERE category_nlp = '기타'
QUALIFY position <= 3 * count(*) OVER () // 10
