-- builds on: listed_pieces
SELECT *
FROM (
    SELECT l.id_set, l.question_piece_id, s.opening_time, s.status, s.created_at AS created_at_set, s.user_id,
           p.is_voted, p.is_skipped, p.created_at AS created_at_piece, p.question_id, q.question_text
    FROM listed_pieces l
    JOIN question_sets s ON s.id = l.id_set
    JOIN question_pieces p ON p.id = l.question_piece_id
    JOIN questions q ON q.id = p.question_id
)
WHERE COLUMNS(*) IS NOT NULL
