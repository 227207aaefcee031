-- builds on: question_impressions
SELECT is_placeholder, count(question_id) AS impression_count, count(DISTINCT question_id) AS question_count,
       count(DISTINCT user_id) AS user_count, avg(is_voted) AS vote_rate, avg(is_skipped) AS skip_rate,
       min(created_at_piece) AS first_shown, max(created_at_piece) AS last_shown
FROM (VALUES (true), (false)) sides(is_placeholder)
LEFT JOIN question_impressions ON is_placeholder = (question_text IN ('vote', ''))
GROUP BY 1
