SELECT created_at, row_number() OVER same_time AS occurrence, id, reason,
       first_value(id) OVER same_time AS first_id, lag(id) OVER same_time = id AS is_copy
FROM account_logs
WHERE kind = 'withdrawal'
WINDOW same_time AS (PARTITION BY created_at ORDER BY id)
QUALIFY occurrence > 1
