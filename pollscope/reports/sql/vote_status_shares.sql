-- builds on: vote_points_all
SELECT attribute, value, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS percentage
FROM (
    SELECT unnest(['status', 'has_read', 'answer_status', 'answer_status_when_read']) AS attribute,
           unnest([status, has_read::TEXT, answer_status, CASE WHEN has_read = 1 THEN answer_status END]) AS value
    FROM vote_points_all
)
WHERE value IS NOT NULL
GROUP BY attribute, value
