-- builds on: accounts, activity_counters
SELECT user_id, created_at, gender, point, is_push_on, ban_status, report_count, alarm_count, friend_count,
       block_user_count AS block_user_id_count, hide_user_id_count, attendance_date_count AS attendance_count,
       pending_chat, pending_votes, address, student_count, school_type || '_' || grade AS school_grade,
       coalesce(pointuse_cnt, 0) AS pointuse_cnt, coalesce(pointget_cnt, 0) AS pointget_cnt,
       coalesce(vote_cnt, 0) AS vote_cnt, coalesce(chosen_cnt, 0) AS chosen_cnt,
       coalesce(event_cnt, 0) AS event_cnt, coalesce(buy_cnt, 0) AS buy_cnt,
       coalesce(buyfail_cnt, 0) AS buyfail_cnt, coalesce(friendreport_cnt, 0) AS friendreport_cnt
FROM accounts
LEFT JOIN activity_counters USING (user_id)
WHERE coalesce(is_superuser, 0) != 1 AND coalesce(is_staff, 0) != 1
  AND gender IS NOT NULL AND address IS NOT NULL AND student_count IS NOT NULL
