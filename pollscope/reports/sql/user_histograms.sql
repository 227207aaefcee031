-- builds on: activity_values
WITH measured AS (
    SELECT column_name, value::HUGEINT AS value, 30 AS bins FROM activity_values WHERE value IS NOT NULL
    UNION ALL SELECT 'point', point, 50 FROM app_users WHERE point IS NOT NULL
    UNION ALL SELECT 'report_count', report_count, 20 FROM app_users WHERE report_count IS NOT NULL
),
-- Ranges are measured in halves, which keeps the range of a constant column whole.
ranges AS (
    SELECT column_name, bins, 2 * min(value) - (min(value) = max(value))::INTEGER AS low,
           greatest(2 * (max(value) - min(value)), 2) AS span
    FROM measured
    GROUP BY column_name, bins
)
SELECT column_name, bin::INTEGER AS bin,
       (low + span * bin / bins) / 2 AS lower_edge, (low + span * (bin + 1) / bins) / 2 AS upper_edge,
       (SELECT count(*) FROM measured m
        WHERE m.column_name = r.column_name AND (2 * value - low) * r.bins >= span * bin
          AND ((2 * value - low) * r.bins < span * (bin + 1) OR bin = r.bins - 1)) AS user_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) r
