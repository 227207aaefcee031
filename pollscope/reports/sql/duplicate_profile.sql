-- builds on: listed_pieces
WITH keyed(source, key, whole_row) AS (
    SELECT 'point_history', id, to_json(t) FROM point_history t
    UNION ALL SELECT 'account_logs', id, to_json(t) FROM account_logs t
    UNION ALL SELECT 'vote_records', question_piece_id, to_json(t) FROM vote_records t
    UNION ALL SELECT 'listed_pieces', question_piece_id, to_json(t) FROM listed_pieces t
)
SELECT source, count(whole_row) AS row_count, row_count - count(DISTINCT whole_row) AS duplicate_rows,
       count(DISTINCT key) AS distinct_keys,
       row_count - distinct_keys - (count(key) < row_count)::INTEGER AS duplicate_keys
FROM (SELECT unnest(['point_history', 'account_logs', 'vote_records', 'listed_pieces']) AS source)
LEFT JOIN keyed USING (source)
GROUP BY source
