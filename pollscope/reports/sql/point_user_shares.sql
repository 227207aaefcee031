-- builds on: vote_points_all
SELECT segment, count(*) AS user_count, round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS percentage
FROM (
    SELECT CASE WHEN sum(list_sum(delta_points)) > 0 THEN 'point_user' ELSE 'non_point_user' END AS segment
    FROM vote_points_all
    GROUP BY user_id
)
GROUP BY segment
