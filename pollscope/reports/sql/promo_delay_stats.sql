-- builds on: claim_delays
SELECT title, count(whole) AS n,
       avg(whole) AS mean, stddev_samp(whole) AS std, min(whole) AS min, quantile_cont(whole, 0.25) AS p25,
       quantile_cont(whole, 0.5) AS p50, quantile_cont(whole, 0.75) AS p75, max(whole) AS max,
       avg(delay) AS mean_delay_days
FROM (SELECT *, floor(delay)::BIGINT AS whole FROM claim_delays)
GROUP BY title
