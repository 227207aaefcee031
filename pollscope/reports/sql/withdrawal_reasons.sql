SELECT reason, count(*) AS withdrawal_count,
       round_even(100000 * count(*) / sum(count(*)) OVER (), 0) / 1000 AS percentage
FROM account_logs
WHERE kind = 'withdrawal'
GROUP BY reason
QUALIFY reason IS NOT NULL
