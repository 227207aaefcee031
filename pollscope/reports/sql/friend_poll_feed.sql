WITH friends AS (
    SELECT DISTINCT id AS user_id, unnest(TRY_CAST(TRY_CAST(friend_id_list AS JSON) AS BIGINT[])) AS friend
    FROM app_users
    WHERE regexp_full_match(friend_id_list, '\s*\[\s*(-?(0|[1-9]\d*)\s*(,\s*-?(0|[1-9]\d*)\s*)*)?\]\s*')
      AND list_position(TRY_CAST(TRY_CAST(friend_id_list AS JSON) AS BIGINT[]), NULL) IS NULL
),
candidates AS (
    SELECT f.user_id, v.question_id, count(DISTINCT friend) AS friend_voters
    FROM friends f
    JOIN vote_records v ON v.user_id = f.friend
    WHERE f.friend != f.user_id AND v.question_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY friend_voters DESC, question_id))::INTEGER AS rank,
       question_id, friend_voters
FROM candidates
ANTI JOIN vote_records USING (user_id, question_id)
QUALIFY rank <= 5
