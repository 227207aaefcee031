-- builds on: vote_roles
SELECT v.* EXCLUDE (join_case), p.delta_points
FROM vote_roles v
JOIN (
    SELECT user_question_record_id, user_id, list(delta_point ORDER BY created_at, id) AS delta_points
    FROM point_history
    GROUP BY ALL
) p ON p.user_question_record_id = v.id AND p.user_id = v.point_owner
