SELECT *,
       round_even(100000 * voter_count / nullif(user_count, 0), 0) / 1000 AS voter_pct,
       round_even(100000 * chosen_count / nullif(user_count, 0), 0) / 1000 AS chosen_pct,
       round_even(100000 * withdrawal_count / nullif(user_count, 0), 0) / 1000 AS withdrawal_pct
FROM (
    SELECT (SELECT count(*) FROM app_users) AS user_count,
           (SELECT count(*) FROM app_users WHERE ban_status = 'W') AS withdrawn_accounts,
           (SELECT count(DISTINCT user_id) FROM vote_records) AS voter_count,
           (SELECT count(DISTINCT chosen_user_id) FROM vote_records) AS chosen_count,
           (SELECT count(*) FROM account_logs WHERE kind = 'withdrawal') AS withdrawal_count
)
