-- builds on: vote_points_all
SELECT row_number() OVER (ORDER BY response_time_hr DESC NULLS LAST, id, point_owner) AS position, *
FROM (
    SELECT id, point_owner, (epoch_us(answer_updated_at) - epoch_us(created_at)) / 3600e6 AS response_time_hr
    FROM vote_points_all
)
