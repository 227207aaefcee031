-- builds on: accounts
WITH cut AS (SELECT quantile_cont(point, 0.99) AS point_limit FROM app_users)
SELECT (SELECT point_limit FROM cut) AS point_limit, count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (SELECT attendance_date_count AS x, point AS y FROM accounts WHERE point < (SELECT point_limit FROM cut))
