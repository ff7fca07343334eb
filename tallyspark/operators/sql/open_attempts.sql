-- Attempts of tests that have questions.
SELECT id_log, emp_id, test_id, date_passed FROM test_logs WHERE test_id IN (SELECT test_id FROM questions)
