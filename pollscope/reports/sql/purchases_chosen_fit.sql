-- builds on: activity_counters, vote_points_all
SELECT count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT buy_cnt AS x, (SELECT count(*) FROM vote_points_all v WHERE v.chosen_user_id = c.user_id) AS y
    FROM activity_counters c
    WHERE buy_cnt > 0
)
