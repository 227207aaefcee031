-- builds on: vote_points_all
SELECT count(*) AS row_count, count(DISTINCT user_id) AS voter_count, count(DISTINCT chosen_user_id) AS chosen_count,
       count(DISTINCT question_id) AS question_count, count(delay) AS n, count(*) - count(delay) AS missing_count,
       avg(delay) AS mean, stddev_samp(delay) AS std, min(delay) AS min, quantile_cont(delay, 0.25) AS p25,
       quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.75) AS p75, max(delay) AS max
FROM (SELECT *, (epoch_us(answer_updated_at) - epoch_us(created_at)) / 3600e6 AS delay FROM vote_points_all)
