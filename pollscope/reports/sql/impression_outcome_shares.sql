-- builds on: question_impressions
SELECT attribute, value, count(*) AS impression_count, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM (
    SELECT unnest(['is_voted', 'is_skipped', 'status']) AS attribute,
           unnest([is_voted::TEXT, is_skipped::TEXT, status]) AS value
    FROM question_impressions
)
GROUP BY attribute, value
