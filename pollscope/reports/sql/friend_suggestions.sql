-- builds on: friend_quartiles, listed_users
WITH friends AS (
    SELECT user_id, other FROM listed_users WHERE kind = 'friend' AND other != user_id
),
candidates AS (
    SELECT q.user_id, far.other AS candidate_id, count(*) AS mutual_friends
    FROM friend_quartiles q
    JOIN friends near USING (user_id)
    JOIN friends far ON far.user_id = near.other
    JOIN app_users ON app_users.id = far.other
    WHERE q.quartile = 1 AND far.other != q.user_id
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY mutual_friends DESC, candidate_id))::INTEGER AS rank,
       candidate_id, mutual_friends
FROM candidates c
WHERE NOT EXISTS (FROM listed_users l WHERE l.user_id = c.user_id AND l.other = c.candidate_id)
  AND NOT EXISTS (FROM listed_users l WHERE l.kind = 'block' AND l.user_id = c.candidate_id AND l.other = c.user_id)
QUALIFY rank <= 5
