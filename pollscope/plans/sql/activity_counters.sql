SELECT user_id,
       count(*) FILTER (action = 'spent') AS pointuse_cnt,
       count(*) FILTER (action = 'earned') AS pointget_cnt,
       count(*) FILTER (action = 'voted') AS vote_cnt,
       count(*) FILTER (action = 'chosen') AS chosen_cnt,
       count(*) FILTER (action = 'receipt') AS event_cnt,
       count(*) FILTER (action = 'payment') AS buy_cnt,
       count(*) FILTER (action = 'failed_payment') AS buyfail_cnt,
       count(*) FILTER (action = 'report') AS friendreport_cnt
FROM (
    SELECT user_id, 'spent' AS action FROM point_history WHERE delta_point < 0
    UNION ALL SELECT user_id, 'earned' FROM point_history WHERE delta_point > 0
    UNION ALL SELECT user_id, 'voted' FROM vote_records
    UNION ALL SELECT chosen_user_id, 'chosen' FROM vote_records
    UNION ALL SELECT user_id, kind FROM account_logs WHERE kind IN ('receipt', 'payment', 'failed_payment', 'report')
)
WHERE user_id IS NOT NULL
GROUP BY user_id
