-- builds on: question_categories
SELECT question, category_nlp, max_similarity
FROM question_categories
WHERE contains(question, '것 같은')
