-- builds on: vote_roles
SELECT v.* EXCLUDE (point_owner, join_case), v.created_at::DATE AS ds, p.delta_points, v.point_owner, v.join_case
FROM vote_roles v
JOIN (
    SELECT user_question_record_id, user_id,
           list(delta_point ORDER BY created_at, id) FILTER (delta_point IS NOT NULL) AS delta_points
    FROM point_history
    WHERE created_at < TIMESTAMP '2024-05-01'
    GROUP BY ALL
) p ON p.user_question_record_id = v.id AND p.user_id = v.point_owner
WHERE v.created_at < TIMESTAMP '2024-05-01'
