WITH entries AS (
    SELECT user_id, unnest(TRY_CAST(attendance_date_list AS JSON) ->> '$[*]') AS entry FROM attendance
),
days AS (
    SELECT user_id, TRY_CAST(entry AS DATE) AS day, false AS is_vote
    FROM entries
    WHERE regexp_full_match(entry, '\d{4}-\d\d-\d\d')
    UNION ALL
    SELECT user_id, created_at::DATE, true FROM vote_records
),
users AS (
    SELECT id AS user_id, created_at::DATE AS signup_day, date_trunc('week', created_at)::DATE AS signup_week,
           count(*) OVER (PARTITION BY signup_week) AS cohort_size
    FROM app_users
)
SELECT signup_week, ((day - signup_day) // 7)::INTEGER AS week_number, cohort_size,
       count(DISTINCT user_id) FILTER (NOT is_vote) AS attending_users,
       count(DISTINCT user_id) FILTER (is_vote) AS voting_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM days
JOIN users USING (user_id)
WHERE day >= signup_day
GROUP BY 1, 2, 3
