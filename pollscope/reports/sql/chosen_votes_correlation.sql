-- builds on: choice_counts, vote_points_all
SELECT count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (SELECT chosen_user_id, chosen_count AS x FROM choice_counts)
JOIN (SELECT user_id, count(*) AS y FROM vote_points_all GROUP BY ALL) ON user_id = chosen_user_id
