-- builds on: vote_roles
SELECT hour(p.created_at)::INTEGER AS hour, count(p.delta_point) AS booking_count,
       coalesce(sum(p.delta_point), 0)::BIGINT AS delta_point
FROM point_history p
JOIN vote_roles v ON v.id = p.user_question_record_id AND v.point_owner = p.user_id
GROUP BY 1
