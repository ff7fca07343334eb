-- Risk level and colour per result.
WITH tests AS (
    SELECT test_id, arg_min(test_name, id_quest) AS test_name, count(*) AS n FROM questions GROUP BY test_id),
firsts AS (
    SELECT log_id, position, value FROM (
        SELECT *, row_number() OVER (PARTITION BY log_id, position ORDER BY ts, value) AS rn FROM answers)
    WHERE rn = 1),
progress AS (
    SELECT l.id_log AS log_id, l.emp_id, l.test_id, l.date_passed, t.test_name, t.n,
           count(f.position) AS answered, coalesce(sum(f.value), 0) AS total_points
    FROM test_logs l JOIN tests t ON l.test_id = t.test_id
    LEFT JOIN firsts f ON f.log_id = l.id_log AND f.position BETWEEN 1 AND t.n
    GROUP BY l.id_log, l.emp_id, l.test_id, l.date_passed, t.test_name, t.n),
scored AS (SELECT * FROM progress WHERE n > 0 AND answered = n),
results AS (SELECT s.log_id AS id_log, st.id_emp, st.full_name, st.department, st.position, s.test_name,
                   s.total_points, s.date_passed
            FROM scored s JOIN staff st ON s.emp_id = st.id_emp)
SELECT id_log, full_name, total_points,
       CASE WHEN total_points >= 31 THEN 'НУЖНА БЕСЕДА' WHEN total_points >= 16 THEN 'В зоне риска' ELSE 'Норма' END AS risk,
       CASE WHEN total_points >= 31 THEN 'red' WHEN total_points >= 16 THEN 'yellow' ELSE 'green' END AS colour
FROM results
