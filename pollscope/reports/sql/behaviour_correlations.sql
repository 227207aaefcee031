-- builds on: promo_receipts, vote_points_all, question_impressions
WITH users AS (
    SELECT user_id, coalesce(claims, 0) AS event_participation_count, coalesce(moved, 0) AS total_point_used,
           coalesce(shown, 0) AS question_participation_count
    FROM (SELECT user_id, count(*) AS claims FROM promo_receipts WHERE user_id IS NOT NULL GROUP BY ALL)
    FULL JOIN (
        SELECT point_owner AS user_id, abs(sum(list_sum(delta_points)))::BIGINT AS moved FROM vote_points_all GROUP BY 1
    ) USING (user_id)
    FULL JOIN (SELECT user_id, count(*) AS shown FROM question_impressions GROUP BY ALL) USING (user_id)
),
measured AS (
    SELECT * FROM (SELECT * FROM users UNION ALL BY NAME SELECT NULL AS user_id)
    UNPIVOT INCLUDE NULLS (x FOR measure IN (event_participation_count, total_point_used, question_participation_count))
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.x) AS n,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(b.x, a.x) END AS correlation
FROM measured a
JOIN measured b ON a.user_id IS NOT DISTINCT FROM b.user_id
GROUP BY 1, 2
