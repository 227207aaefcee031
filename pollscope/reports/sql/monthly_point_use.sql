SELECT strftime(created_at, '%Y-%m') AS year_month, count(*) AS use_count, sum(delta_point)::BIGINT AS total_used_points
FROM point_history
WHERE delta_point < 0
GROUP BY 1
