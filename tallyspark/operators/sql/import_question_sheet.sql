-- New questions under their tests; unseen test names become new tests.
WITH stored AS (
  SELECT test_name, min(test_id) AS test_id
  FROM (SELECT test_id, arg_min(test_name, id_quest) AS test_name FROM questions GROUP BY test_id) GROUP BY test_name
), unseen AS (
  SELECT test_name, min(row_no) AS first_row FROM question_entries
  WHERE test_name <> '' AND test_name NOT IN (SELECT test_name FROM stored WHERE test_name IS NOT NULL) GROUP BY test_name
), tests AS (
  SELECT test_name, test_id FROM stored UNION ALL
  SELECT test_name, (SELECT max(test_id) FROM (SELECT test_id FROM questions UNION ALL SELECT test_id FROM test_logs))
                    + row_number() OVER (ORDER BY first_row) FROM unseen
)
SELECT e.row_no, (SELECT max(id_quest) FROM questions) + row_number() OVER (ORDER BY e.row_no) AS id_quest,
       t.test_id, e.test_name, e.quest_text
FROM question_entries e JOIN tests t ON t.test_name = e.test_name WHERE e.test_name <> '' AND e.quest_text <> ''
