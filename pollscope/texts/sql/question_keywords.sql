WITH texts AS (
    SELECT DISTINCT question_text AS question,
           regexp_replace(
               regexp_replace(replace(lower(question_text), '?', ''), '(사람은|사람|친구는|친구)$', ''),
               '(은|는|이|가|을|를|와|과|도|만|까지|라도)$', ''
           ) AS stripped
    FROM questions
    WHERE question_text IS NOT NULL
)
SELECT question, stripped,
       coalesce(array_to_string([
           token FOR token IN regexp_extract_all(stripped, '[^\pZ\t-\r\x{85}]+')
           IF token NOT IN (
               '같', '같다', '같이', '듯', '제일', '가장', '뭐', '여기', '너', '얘는', '애', '항상', '되게',
               '정말', '진짜', '좀', '제법', '엄청', '꽤', '사람', '친구', '누구', '이', '그', '저', '학교'
           )
       ], ' '), '') AS processed
FROM texts
