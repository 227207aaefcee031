SELECT year_month, signup_count, withdrawal_count, coalesce(withdrawal_count > signup_count, false) AS is_shrinking
FROM (SELECT strftime(created_at, '%Y-%m') AS year_month, count(*) AS signup_count FROM app_users GROUP BY 1)
LEFT JOIN (
    SELECT strftime(created_at, '%Y-%m') AS year_month, count(*) AS withdrawal_count
    FROM account_logs
    WHERE kind = 'withdrawal'
    GROUP BY 1
) USING (year_month)
