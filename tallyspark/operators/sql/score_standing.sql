-- Percentile of every scored attempt among the scored attempts of its test.
WITH tests AS (SELECT test_id, count(*) AS n FROM questions GROUP BY test_id),
firsts AS (SELECT log_id, position, arg_min(value, (ts, value)) AS value FROM answers GROUP BY log_id, position),
scored AS (
  SELECT l.id_log, l.emp_id, l.test_id, sum(f.value)::BIGINT AS total_points
  FROM test_logs l JOIN tests t USING (test_id) JOIN firsts f ON f.log_id = l.id_log AND f.position BETWEEN 1 AND t.n
  GROUP BY l.id_log, l.emp_id, l.test_id, t.n HAVING count(*) = t.n
)
SELECT id_log, emp_id, test_id, total_points,
       100.0 * (rank() OVER (PARTITION BY test_id ORDER BY total_points) - 1
                + count(*) OVER (PARTITION BY test_id, total_points) / 2) / count(*) OVER (PARTITION BY test_id) AS percentile
FROM scored
