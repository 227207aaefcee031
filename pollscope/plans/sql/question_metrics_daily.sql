-- builds on: question_impressions, vote_points_daily, question_categories
WITH shown AS (
    SELECT *, created_at_piece::DATE AS ds FROM question_impressions WHERE ds <= DATE '2024-04-30'
),
exposure AS (
    SELECT ds, question_id, question_text, count(*) AS exposed_impressions,
           sum(is_voted)::BIGINT AS voted_users, sum(is_skipped)::BIGINT AS skipped_users
    FROM shown
    GROUP BY ALL
),
pairs AS (
    SELECT shown.ds, shown.question_id, is_voted,
           [x FOR x IN coalesce(delta_points, []) IF x < 0] AS spent,
           [x FOR x IN coalesce(delta_points, []) IF x > 0] AS earned
    FROM shown
    LEFT JOIN vote_points_daily USING (question_id, user_id, question_piece_id)
),
points AS (
    SELECT ds, question_id, sum(is_voted)::BIGINT AS vote_count,
           sum(len(spent))::BIGINT AS point_used_count, coalesce(sum(list_sum(spent)), 0)::BIGINT AS point_used_total,
           avg(coalesce(list_avg(spent), 0)) AS point_used_avg,
           sum(len(earned))::BIGINT AS point_gain_count, coalesce(sum(list_sum(earned)), 0)::BIGINT AS point_gain_total
    FROM pairs
    GROUP BY ALL
)
SELECT ds, question_id, question_text, category_nlp, exposed_impressions, voted_users, skipped_users, vote_count,
       point_used_count, point_used_total, point_used_avg, point_gain_count, point_gain_total,
       voted_users / exposed_impressions AS vote_rate, skipped_users / exposed_impressions AS skip_rate,
       point_used_count / exposed_impressions AS point_used_rate, vote_rate AS avg_votes_per_impression
FROM exposure
JOIN points USING (ds, question_id)
JOIN question_categories ON question = question_text
