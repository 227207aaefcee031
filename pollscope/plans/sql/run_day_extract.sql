SELECT source, created_at::DATE AS ds, count(*) AS row_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM (
    SELECT 'vote_records' AS source, created_at FROM vote_records
    UNION ALL
    SELECT 'point_history', created_at FROM point_history
)
WHERE created_at < TIMESTAMP '2024-05-01'
GROUP BY ALL
