-- builds on: question_impressions
SELECT hour(created_at_set)::INTEGER AS hour,
       sum(is_voted)::BIGINT AS vote_count, sum(is_skipped)::BIGINT AS skip_count, count(*) AS total_count
FROM question_impressions
GROUP BY 1
