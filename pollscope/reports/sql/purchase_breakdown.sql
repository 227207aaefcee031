SELECT dimension, value, count(*) AS purchase_count
FROM (
    SELECT unnest(['product', 'hour', 'month']) AS dimension,
           unnest([product_id, strftime(created_at, '%H'), strftime(created_at, '%Y-%m')]) AS value
    FROM account_logs
    WHERE kind = 'payment'
)
WHERE value IS NOT NULL
GROUP BY ALL
