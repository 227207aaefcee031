-- builds on: quartile_users
SELECT quartile, count(user_id) AS user_count, min(friend_count) AS min_friends, max(friend_count) AS max_friends,
       round_even(100 * sum(friend_count) / count(friend_count), 0) / 100 AS mean_friend_count,
       round_even(100 * sum(point) / count(point), 0) / 100 AS mean_point,
       round_even(100 * avg(attendance_date_count), 0) / 100 AS mean_attendance_date_count,
       round_even(100 * sum(vote_cnt) / count(vote_cnt), 0) / 100 AS mean_vote_cnt,
       round_even(100 * sum(chosen_cnt) / count(chosen_cnt), 0) / 100 AS mean_chosen_cnt,
       round_even(100 * sum(buy_cnt) / count(buy_cnt), 0) / 100 AS mean_buy_cnt,
       round_even(100 * sum(alarm_count) / count(alarm_count), 0) / 100 AS mean_alarm_count,
       round_even(100 * sum(pointuse_cnt) / count(pointuse_cnt), 0) / 100 AS mean_pointuse_cnt,
       round_even(100 * sum(pointget_cnt) / count(pointget_cnt), 0) / 100 AS mean_pointget_cnt
FROM (SELECT unnest([1, 2, 3, 4]) AS quartile)
LEFT JOIN quartile_users USING (quartile)
GROUP BY quartile
