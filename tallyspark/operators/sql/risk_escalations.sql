-- Scored attempts with a higher risk level than the person's previous one at the same test.
WITH sizes AS (SELECT test_id, count(*) AS n FROM questions GROUP BY test_id), firsts AS (
  SELECT log_id, position, value FROM answers
  QUALIFY row_number() OVER (PARTITION BY log_id, position ORDER BY ts, value) = 1
), scored AS (
  SELECT l.id_log, l.emp_id, l.test_id, l.date_passed, sum(f.value)::BIGINT AS points
  FROM test_logs l JOIN sizes s ON s.test_id = l.test_id
  JOIN firsts f ON f.log_id = l.id_log AND f.position BETWEEN 1 AND s.n
  GROUP BY l.id_log, l.emp_id, l.test_id, l.date_passed, s.n HAVING count(*) = s.n
), pairs AS (
  SELECT *, lag(points) OVER (PARTITION BY emp_id, test_id ORDER BY date_passed, id_log) AS previous FROM scored
), levels AS (
  SELECT *, (points >= 16)::INT + (points >= 31)::INT AS level, (previous >= 16)::INT + (previous >= 31)::INT AS before FROM pairs
), names AS (SELECT unnest([0, 1, 2]) AS level, unnest(['Норма', 'В зоне риска', 'НУЖНА БЕСЕДА']) AS risk)
SELECT l.id_log, l.emp_id, s.full_name, l.test_id, l.previous AS previous_points, b.risk AS previous_risk,
       l.points AS total_points, n.risk
FROM levels l JOIN staff s ON s.id_emp = l.emp_id
JOIN names b ON b.level = l.before JOIN names n ON n.level = l.level WHERE l.level > l.before
