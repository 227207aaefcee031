-- builds on: question_impressions, vote_roles, question_categories
WITH shown AS (
    SELECT *, row_number() OVER () AS impression, created_at_piece::DATE AS ds,
           if(ds BETWEEN DATE '2023-05-01' AND DATE '2023-05-07', DATE '2024-04-30', DATE '2023-05-10') AS as_of
    FROM question_impressions
    WHERE created_at_piece < TIMESTAMP '2023-05-11'
),
known AS (
    SELECT as_of, v.id, v.join_case, v.question_id, v.user_id, v.question_piece_id,
           count(*) FILTER (delta_point < 0) AS spendings,
           sum(delta_point) FILTER (delta_point < 0) AS spent, sum(delta_point) FILTER (delta_point > 0) AS earned
    FROM (SELECT *, unnest([DATE '2023-05-10', DATE '2024-04-30']) AS as_of FROM vote_roles) v
    JOIN point_history p ON p.user_question_record_id = v.id AND p.user_id = v.point_owner
    WHERE v.created_at::DATE <= as_of AND p.created_at::DATE <= as_of
    GROUP BY ALL
)
SELECT ds, question_id, as_of, category_nlp, count(DISTINCT impression) AS exposed_impressions,
       sum(is_voted)::BIGINT AS vote_count, coalesce(sum(spendings), 0)::BIGINT AS point_used_count,
       coalesce(sum(spent), 0)::BIGINT AS point_used_total, coalesce(sum(earned), 0)::BIGINT AS point_gain_total
FROM shown
LEFT JOIN known USING (as_of, question_id, user_id, question_piece_id)
JOIN question_categories ON question = question_text
GROUP BY ALL
