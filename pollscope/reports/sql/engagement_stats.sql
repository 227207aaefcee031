-- builds on: vote_points_all
SELECT user_id, count(*) AS questions_sent, avg(has_read) AS read_rate,
       avg((epoch_us(answer_updated_at) - epoch_us(created_at)) / 1e6) AS avg_response_time
FROM vote_points_all
GROUP BY user_id
