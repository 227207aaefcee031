SELECT DISTINCT kind, id AS user_id, unnest(TRY_CAST(TRY_CAST(ids AS JSON) AS BIGINT[])) AS other
FROM (
    SELECT 'friend' AS kind, id, friend_id_list AS ids FROM app_users
    UNION ALL
    SELECT 'block', id, block_user_id_list FROM app_users
)
WHERE regexp_full_match(ids, '\s*\[\s*(-?(0|[1-9]\d*)\s*(,\s*-?(0|[1-9]\d*)\s*)*)?\]\s*')
  AND list_position(TRY_CAST(TRY_CAST(ids AS JSON) AS BIGINT[]), NULL) IS NULL
