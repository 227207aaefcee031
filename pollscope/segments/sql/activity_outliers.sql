-- builds on: final_users
WITH measured AS (
    SELECT user_id, unnest(range(7)) AS place,
           unnest(['attendance_count', 'friend_count', 'vote_cnt', 'event_cnt', 'buy_cnt', 'chosen_cnt',
                   'pointuse_cnt'])
               AS feature,
           ln(1 + unnest([attendance_count, friend_count, vote_cnt, event_cnt, buy_cnt, chosen_cnt, pointuse_cnt])) AS x
    FROM final_users
),
scored AS (
    SELECT *, CASE WHEN min(x) OVER w = max(x) OVER w THEN 0 ELSE (x - avg(x) OVER w) / stddev_pop(x) OVER w END AS z
    FROM measured
    WINDOW w AS (PARTITION BY feature)
)
SELECT user_id, max(abs(z)) AS max_abs_z,
       coalesce(list(feature ORDER BY place) FILTER (abs(z) > 5), []) AS outlier_features, max_abs_z > 5 AS is_outlier
FROM scored
GROUP BY user_id
