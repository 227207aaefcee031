-- builds on: accounts
SELECT *
FROM (
    SELECT user_id, created_at, gender, point, is_push_on, ban_status, report_count, alarm_count, pending_chat,
           pending_votes, group_id, friend_count, block_user_count, hide_user_id_count, attendance_date_count,
           grade, class_num, school_id, address, student_count, school_type
    FROM accounts
    WHERE is_superuser = 0 AND is_staff = 0
)
WHERE COLUMNS(*) IS NOT NULL
