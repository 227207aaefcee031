WITH months AS (
    SELECT year_month, vote_count,
           (SELECT count(*) FROM app_users WHERE strftime(created_at, '%Y-%m') <= year_month)
           - (SELECT count(*) FROM account_logs
              WHERE kind = 'withdrawal' AND strftime(created_at, '%Y-%m') <= year_month)
               AS headcount
    FROM (SELECT strftime(created_at, '%Y-%m') AS year_month, count(*) AS vote_count FROM vote_records GROUP BY 1)
)
SELECT *, CASE WHEN headcount > 0 THEN round_even(10000 * vote_count / headcount, 0) / 100 END AS vote_ratio
FROM months
