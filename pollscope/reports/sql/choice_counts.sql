-- builds on: vote_points_all
SELECT chosen_user_id, point_owner, count(*) AS chosen_count
FROM vote_points_all
WHERE chosen_user_id IS NOT NULL
GROUP BY ALL
