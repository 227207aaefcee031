WITH list_texts AS (
    SELECT unnest([friend_id_list, block_user_id_list, hide_user_id_list]) AS text FROM app_users
    UNION
    SELECT attendance_date_list FROM attendance
),
sizes AS (
    SELECT text,
           CASE json_type(value)
               WHEN 'ARRAY' THEN json_array_length(value)::BIGINT
               WHEN 'OBJECT' THEN len(list_distinct(json_keys(value)))
           END AS size
    FROM (SELECT text, CASE WHEN json_valid(text) THEN text END AS value FROM list_texts)
)
SELECT u.id AS user_id, u.* EXCLUDE (id), g.grade, g.class_num, g.school_id, s.address, s.student_count, s.school_type,
       coalesce(friends.size, 0) AS friend_count, coalesce(blocked.size, 0) AS block_user_count,
       coalesce(hidden.size, 0) AS hide_user_id_count, coalesce(attended.size, 0) AS attendance_date_count
FROM app_users u
LEFT JOIN attendance a ON a.user_id = u.id
LEFT JOIN class_groups g ON g.id = u.group_id
LEFT JOIN schools s ON s.id = g.school_id
LEFT JOIN sizes friends ON friends.text = u.friend_id_list
LEFT JOIN sizes blocked ON blocked.text = u.block_user_id_list
LEFT JOIN sizes hidden ON hidden.text = u.hide_user_id_list
LEFT JOIN sizes attended ON attended.text = a.attendance_date_list
