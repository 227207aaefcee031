-- builds on: claim_delays
WITH ranges AS (
    SELECT title, min(delay) - if(min(delay) = max(delay), 0.5, 0) AS low,
           if(min(delay) = max(delay), 1, max(delay) - min(delay)) AS span, min(delay) = max(delay) AS is_constant
    FROM claim_delays
    WHERE delay IS NOT NULL
    GROUP BY title
)
SELECT title, bin::INTEGER AS bin, low + span * bin / 20 AS lower_edge, low + span * (bin + 1) / 20 AS upper_edge,
       (SELECT count(delay) FROM claim_delays c
        WHERE c.title = r.title
          AND bin = if(is_constant, 10, least(floor((delay - low) * 20 / span), 19))) AS claim_count
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) r
