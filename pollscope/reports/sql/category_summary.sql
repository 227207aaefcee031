-- builds on: question_metrics_total, metrics_per_text
SELECT category_nlp,
       (SELECT count(*) FROM question_metrics_total m WHERE m.category_nlp = t.category_nlp) AS question_count,
       count(*) AS text_count,
       round_even(100 * sum(exposed_impressions) / count(exposed_impressions), 0) / 100 AS mean_exposed_impressions,
       round_even(100 * sum(voted_users) / count(voted_users), 0) / 100 AS mean_voted_users,
       round_even(100 * sum(skipped_users) / count(skipped_users), 0) / 100 AS mean_skipped_users,
       round_even(100 * sum(vote_count) / count(vote_count), 0) / 100 AS mean_vote_count,
       round_even(100 * sum(point_used_count) / count(point_used_count), 0) / 100 AS mean_point_used_count,
       round_even(100 * sum(point_used_total) / count(point_used_total), 0) / 100 AS mean_point_used_total,
       round_even(100 * sum(point_used_avg) / count(point_used_avg), 0) / 100 AS mean_point_used_avg,
       round_even(100 * sum(point_gain_count) / count(point_gain_count), 0) / 100 AS mean_point_gain_count,
       round_even(100 * sum(point_gain_total) / count(point_gain_total), 0) / 100 AS mean_point_gain_total,
       round_even(100 * sum(vote_rate) / count(vote_rate), 0) / 100 AS mean_vote_rate,
       round_even(100 * sum(skip_rate) / count(skip_rate), 0) / 100 AS mean_skip_rate,
       round_even(100 * sum(point_used_rate) / count(point_used_rate), 0) / 100 AS mean_point_used_rate,
       round_even(100 * avg(avg_votes_per_impression), 0) / 100 AS mean_avg_votes_per_impression
FROM metrics_per_text t
GROUP BY category_nlp
