-- builds on: promo_receipts
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, user_id))::INTEGER AS rank,
       user_id, count(*) AS row_count
FROM (
    SELECT 'purchases' AS ranking, user_id FROM account_logs WHERE kind = 'payment'
    UNION ALL
    SELECT 'claims', user_id FROM promo_receipts
)
WHERE user_id IS NOT NULL
GROUP BY ranking, user_id
QUALIFY rank <= 10
