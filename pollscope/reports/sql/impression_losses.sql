-- builds on: listed_pieces
SELECT s.status,
       CASE WHEN l.id_set IS NULL THEN 'no_list'
            WHEN p.id IS NULL THEN 'no_piece'
            WHEN q.id IS NULL THEN 'no_question'
            WHEN s.opening_time IS NULL OR s.status IS NULL OR p.is_voted IS NULL OR p.is_skipped IS NULL
                 OR q.question_text IS NULL THEN 'null_value'
            ELSE 'kept'
       END AS outcome,
       count(*) AS entries, count(DISTINCT s.id) AS set_count
FROM question_sets s
LEFT JOIN listed_pieces l ON l.id_set = s.id
LEFT JOIN question_pieces p ON p.id = l.question_piece_id
LEFT JOIN questions q ON q.id = p.question_id
GROUP BY 1, 2
