-- builds on: total_users
SELECT column_name, count(value) AS n,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT * FROM total_users UNION ALL BY NAME SELECT NULL AS user_id)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    point, is_push_on, report_count, alarm_count, pending_chat, pending_votes, friend_count, block_user_count,
    hide_user_id_count, attendance_date_count, student_count,
    pointuse_cnt, pointget_cnt, vote_cnt, chosen_cnt, event_cnt, buy_cnt, buyfail_cnt, friendreport_cnt
))
GROUP BY column_name
