SELECT l.id AS id_log, l.user_id, l.event_id, l.created_at AS created_at_log, l.plus_point AS plus_point_log,
       p.title, p.plus_point AS plus_point_event, p.created_at AS created_at_event
FROM account_logs l
JOIN promotions p ON p.id = l.event_id
WHERE l.kind = 'receipt'
