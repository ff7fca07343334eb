-- Tests with the name of their lowest question id and question count.
SELECT test_id, arg_min(test_name, id_quest) AS test_name, count(*) AS n_questions FROM questions GROUP BY test_id
