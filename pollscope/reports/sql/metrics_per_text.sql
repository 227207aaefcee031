-- builds on: question_metrics_total
SELECT *
FROM question_metrics_total
QUALIFY row_number() OVER (PARTITION BY question_text ORDER BY question_id) = 1
