-- Advice by inclusive score band.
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
scored AS (SELECT * FROM progress WHERE n > 0 AND answered = n)
SELECT log_id, total_points,
       CASE WHEN total_points BETWEEN 0 AND 15 THEN 'Все в порядке.'
            WHEN total_points BETWEEN 16 AND 30 THEN 'Рекомендуем отдых.'
            WHEN total_points BETWEEN 31 AND 100 THEN 'Высокий уровень стресса!' END AS advice_text
FROM scored
