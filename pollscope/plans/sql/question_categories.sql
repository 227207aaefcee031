-- builds on: text_vectors
WITH cosines AS (
    SELECT question, t.id, t.name,
           CASE WHEN list_dot_product(vector, vector) = 0 THEN 0
                ELSE list_cosine_similarity(vector, t.embedding::DOUBLE[])
           END AS cosine
    FROM text_vectors, topics t
),
per_text AS (
    SELECT question, max(cosine) AS max_similarity, first(name ORDER BY cosine DESC, id) AS nearest,
           list(cosine ORDER BY id) AS sims
    FROM cosines
    GROUP BY question
)
SELECT question,
       CASE WHEN max_similarity < 0.35 THEN '기타' WHEN max_similarity >= 0.35 THEN nearest END AS category_nlp,
       max_similarity, sims[1] AS sim_1, sims[2] AS sim_2, sims[3] AS sim_3, sims[4] AS sim_4, sims[5] AS sim_5
FROM per_text
