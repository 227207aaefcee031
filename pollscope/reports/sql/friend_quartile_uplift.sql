-- builds on: quartile_users
SELECT metric, avg(value) FILTER (quartile = 1) AS bottom_mean, avg(value) FILTER (quartile = 4) AS top_mean,
       top_mean / nullif(bottom_mean, 0) AS uplift
FROM (SELECT * FROM quartile_users UNION ALL BY NAME SELECT NULL AS user_id)
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    friend_count, point, attendance_date_count, vote_cnt, chosen_cnt, buy_cnt, alarm_count, pointuse_cnt, pointget_cnt
))
GROUP BY metric
