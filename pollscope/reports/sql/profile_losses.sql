-- builds on: accounts
WITH gaps AS (
    SELECT COLUMNS(*) IS NULL
    FROM (
        SELECT gender, point, is_push_on, ban_status, report_count, alarm_count, pending_chat, pending_votes, group_id,
               grade, class_num, school_id, address, student_count, school_type
        FROM accounts
        WHERE is_superuser = 0 AND is_staff = 0
    )
)
SELECT array_to_string([name FOR name IN json_keys(flags) IF (flags ->> name) = 'true'], ', ') AS missing_columns,
       count(*) AS user_count
FROM (SELECT to_json(gaps) AS flags FROM gaps)
WHERE json_contains(flags, 'true')
GROUP BY 1
