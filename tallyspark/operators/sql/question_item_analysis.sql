-- Per question of complete attempts: mean value and correlation with the rest of the test.
WITH positions AS (
  SELECT id_quest, test_id, row_number() OVER (PARTITION BY test_id ORDER BY id_quest)::INT AS position,
         count(*) OVER (PARTITION BY test_id) AS n
  FROM questions
), firsts AS (
  SELECT log_id, position, value FROM answers
  QUALIFY row_number() OVER (PARTITION BY log_id, position ORDER BY ts, value) = 1
), counted AS (
  SELECT f.log_id, p.id_quest, p.test_id, p.position, p.n, f.value,
         count(*) OVER (PARTITION BY f.log_id) AS answered, sum(f.value) OVER (PARTITION BY f.log_id) - f.value AS rest
  FROM firsts f JOIN test_logs l ON l.id_log = f.log_id JOIN positions p ON p.test_id = l.test_id AND p.position = f.position
)
SELECT id_quest, test_id, position, count(*) AS attempts, avg(value) AS avg_value,
       CASE WHEN min(value) < max(value) AND min(rest) < max(rest) THEN corr(value, rest) END AS rest_correlation
FROM counted WHERE answered = n GROUP BY id_quest, test_id, position
