-- builds on: accounts, vote_points_all
SELECT metric, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT 'chosen_count' AS metric, friend_count AS x,
           (SELECT count(*) FROM vote_points_all v WHERE v.chosen_user_id = a.user_id) AS y
    FROM accounts a
    UNION ALL
    SELECT 'vote_count', friend_count, (SELECT count(*) FROM vote_points_all v WHERE v.user_id = a.user_id)
    FROM accounts a
)
RIGHT JOIN (SELECT unnest(['chosen_count', 'vote_count']) AS metric) USING (metric)
GROUP BY metric
