-- builds on: promo_receipts
SELECT title,
       CASE WHEN regexp_full_match(created_at_event, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
            THEN (epoch_us(created_at_log) - epoch_us(TRY_CAST(created_at_event AS TIMESTAMP))) / 86400e6
       END AS delay
FROM promo_receipts
WHERE title IS NOT NULL
