-- builds on: user_profiles, activity_counters
SELECT user_id, created_at, gender, point, is_push_on, ban_status, report_count, alarm_count, pending_chat,
       pending_votes, friend_count, block_user_count, hide_user_id_count, attendance_date_count, student_count,
       school_type || '_' || grade AS school_grade,
       coalesce(pointuse_cnt, 0) AS pointuse_cnt, coalesce(pointget_cnt, 0) AS pointget_cnt,
       coalesce(vote_cnt, 0) AS vote_cnt, coalesce(chosen_cnt, 0) AS chosen_cnt,
       coalesce(event_cnt, 0) AS event_cnt, coalesce(buy_cnt, 0) AS buy_cnt,
       coalesce(buyfail_cnt, 0) AS buyfail_cnt, coalesce(friendreport_cnt, 0) AS friendreport_cnt,
       CASE WHEN address LIKE '%서울%' THEN '서울특별시'
            WHEN address LIKE '%부산%' THEN '부산광역시'
            WHEN address LIKE '%대구%' THEN '대구광역시'
            WHEN address LIKE '%인천%' THEN '인천광역시'
            WHEN address LIKE '%광주%' THEN '광주광역시'
            WHEN address LIKE '%대전%' THEN '대전광역시'
            WHEN address LIKE '%울산%' THEN '울산광역시'
            WHEN address LIKE '%세종%' THEN '세종특별자치시'
            WHEN address LIKE '%경기%' THEN '경기도'
            WHEN address LIKE '%강원%' THEN '강원도'
            WHEN regexp_matches(address, '충북|충청북도') THEN '충청북도'
            WHEN regexp_matches(address, '충남|충청남도') THEN '충청남도'
            WHEN regexp_matches(address, '전북|전라북도') THEN '전라북도'
            WHEN regexp_matches(address, '전남|전라남도') THEN '전라남도'
            WHEN regexp_matches(address, '경북|경상북도') THEN '경상북도'
            WHEN regexp_matches(address, '경남|경상남도') THEN '경상남도'
            WHEN address LIKE '%제주%' THEN '제주특별자치도'
       END AS province
FROM user_profiles
LEFT JOIN activity_counters USING (user_id)
WHERE province IS NOT NULL
