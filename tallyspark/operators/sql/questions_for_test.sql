-- Questions numbered within their test by id.
SELECT test_id, CAST(row_number() OVER (PARTITION BY test_id ORDER BY id_quest) AS INTEGER) AS position,
       id_quest, quest_text
FROM questions
