SELECT created_at::DATE AS signup_date, count(*) AS signup_count
FROM app_users
GROUP BY 1
