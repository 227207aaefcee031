-- builds on: accounts
SELECT attribute, value, count(*) AS user_count, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM (
    SELECT unnest(['gender', 'is_push_on', 'is_superuser', 'is_staff', 'ban_status', 'grade', 'school_type'])
               AS attribute,
           unnest([gender, is_push_on::TEXT, is_superuser::TEXT, is_staff::TEXT, ban_status, grade::TEXT, school_type])
               AS value
    FROM accounts
)
WHERE value IS NOT NULL
GROUP BY attribute, value
