-- builds on: vote_points_daily
SELECT v.id, join_case, point_owner, ds, delta_points,
       CASE WHEN greatest(ds, last_day) <= DATE '2023-05-01' THEN DATE '2023-05-01'
            WHEN greatest(ds, last_day) <= DATE '2023-05-02' THEN DATE '2023-05-02'
            ELSE DATE '2024-04-30'
       END AS merged_on
FROM vote_points_daily v
JOIN (
    SELECT user_question_record_id, user_id, max(created_at)::DATE AS last_day
    FROM point_history
    WHERE created_at < TIMESTAMP '2024-05-01'
    GROUP BY ALL
) p ON p.user_question_record_id = v.id AND p.user_id = v.point_owner
