-- Requests of known people for known tests, numbered after the stored attempts.
WITH people AS (SELECT full_name, min(id_emp) AS emp_id FROM staff GROUP BY full_name),
tests AS (
  SELECT test_name, min(test_id) AS test_id
  FROM (SELECT test_id, arg_min(test_name, id_quest) AS test_name FROM questions GROUP BY test_id) GROUP BY test_name
)
SELECT r.row_no, (SELECT coalesce(max(id_log), 0) FROM test_logs) + row_number() OVER (ORDER BY r.row_no) AS id_log,
       p.emp_id, t.test_id, r.ts AS date_passed
FROM attempt_requests r JOIN people p ON p.full_name = r.full_name JOIN tests t ON t.test_name = r.test_name
