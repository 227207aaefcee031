SELECT id AS id_set, unnest(TRY_CAST(TRY_CAST(question_piece_id_list AS JSON) AS BIGINT[])) AS question_piece_id
FROM question_sets
WHERE regexp_full_match(question_piece_id_list, '\s*\[\s*(-?(0|[1-9]\d*)\s*(,\s*-?(0|[1-9]\d*)\s*)*)?\]\s*')
  AND list_position(TRY_CAST(TRY_CAST(question_piece_id_list AS JSON) AS BIGINT[]), NULL) IS NULL
