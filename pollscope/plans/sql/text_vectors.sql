SELECT question_text AS question,
       arg_min(embedding::DOUBLE[], id)
           FILTER (len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32) AS vector
FROM questions
WHERE question_text IS NOT NULL
GROUP BY question_text
