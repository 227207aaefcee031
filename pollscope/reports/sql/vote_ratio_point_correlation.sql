-- builds on: monthly_vote_ratio, monthly_point_use
SELECT measure, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (SELECT unnest(['use_count', 'points_used']) AS measure)
LEFT JOIN (
    SELECT 100 * vote_count / headcount AS x,
           unnest(['use_count', 'points_used']) AS measure, unnest([use_count, abs(total_used_points)]) AS y
    FROM monthly_vote_ratio
    JOIN monthly_point_use USING (year_month)
    WHERE vote_ratio IS NOT NULL
) USING (measure)
GROUP BY measure
