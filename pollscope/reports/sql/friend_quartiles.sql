-- builds on: total_users
SELECT user_id, friend_count, quartile,
       ['1구간(하위25%)', '2구간(25-50%)', '3구간(50-75%)', '4구간(상위25%)'][quartile] AS label,
       edges[quartile] AS lower_edge, edges[quartile + 1] AS upper_edge
FROM (
    SELECT *, CASE WHEN friend_count <= edges[2] THEN 1
                   WHEN friend_count <= edges[3] THEN 2
                   WHEN friend_count <= edges[4] THEN 3
                   ELSE 4
              END AS quartile
    FROM (SELECT *, quantile_cont(friend_count, [0, 0.25, 0.5, 0.75, 1]) OVER () AS edges FROM total_users)
)
