SELECT *, user_id AS point_owner, 'user_id' AS join_case FROM vote_records
UNION ALL
SELECT *, chosen_user_id, 'chosen_user_id' FROM vote_records
