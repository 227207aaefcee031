-- builds on: activity_values
WITH boxes AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM activity_values
    GROUP BY column_name
)
SELECT column_name, count(value) AS n, q1, median, q3,
       least(min(value) FILTER (value >= low), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
       count(*) FILTER (value < low OR value > high) AS outlier_count
FROM activity_values
JOIN boxes USING (column_name)
GROUP BY column_name, q1, median, q3
