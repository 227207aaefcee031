-- builds on: promo_receipts
SELECT (row_number() OVER (ORDER BY count(*) DESC, event_id))::INTEGER AS rank,
       event_id, title, plus_point_event, count(*) AS participation_count,
       (SELECT count(*) FROM promo_receipts) AS total_receipts,
       (SELECT count(DISTINCT user_id) FROM promo_receipts) AS user_count,
       (SELECT count(DISTINCT (user_id, event_id)) / nullif(count(DISTINCT user_id), 0)
        FROM promo_receipts WHERE user_id IS NOT NULL) AS mean_events_per_user
FROM promo_receipts
WHERE title IS NOT NULL AND plus_point_event IS NOT NULL
GROUP BY event_id, title, plus_point_event
QUALIFY rank <= 10
