-- builds on: question_metrics_daily
SELECT (row_number() OVER (ORDER BY vote_count DESC, question_id))::INTEGER AS rank,
       ds, question_id, question_text, category_nlp, exposed_impressions, vote_count, vote_rate, skip_rate,
       point_used_total
FROM question_metrics_daily
WHERE ds = DATE '2023-05-01'
QUALIFY rank <= 10
