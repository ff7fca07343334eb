-- Duration and longest stretch of equal answers of every finished attempt.
WITH tests AS (SELECT test_id, count(*) AS n FROM questions GROUP BY test_id),
firsts AS (SELECT log_id, position, min((ts, value)) AS f FROM answers GROUP BY log_id, position),
given AS (
  SELECT l.id_log, l.test_id, t.n, l.date_passed, f.position, f.f[1] AS ts, f.f[2] AS value,
         f.position - row_number() OVER (PARTITION BY l.id_log, f.f[2] ORDER BY f.position) AS stretch
  FROM test_logs l JOIN tests t USING (test_id) JOIN firsts f ON f.log_id = l.id_log AND f.position BETWEEN 1 AND t.n
), stretches AS (SELECT id_log, value, stretch, count(*) AS size FROM given GROUP BY ALL)
SELECT g.id_log, g.test_id, g.n AS n_questions, (SELECT max(size) FROM stretches s WHERE s.id_log = g.id_log) AS longest_run,
       date_diff('second', g.date_passed, max(g.ts)) AS seconds
FROM given g GROUP BY g.id_log, g.test_id, g.n, g.date_passed HAVING count(*) = g.n
