-- Positions answered more than once within an attempt.
SELECT log_id, position, count(*) AS rows, count(DISTINCT value) AS distinct_values
FROM answers GROUP BY log_id, position HAVING count(*) >= 2
