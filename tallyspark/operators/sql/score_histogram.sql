-- Five equal-width bins over the observed score range.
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
r AS (SELECT CASE WHEN min(total_points) = max(total_points) THEN min(total_points) - 0.5 ELSE min(total_points) END AS lo,
             CASE WHEN min(total_points) = max(total_points) THEN max(total_points) + 0.5 ELSE max(total_points) END AS hi
      FROM scored HAVING count(*) > 0),
b AS (SELECT lo, (hi - lo) / 5.0 AS width FROM r),
binned AS (SELECT least(CAST(floor((s.total_points - b.lo) / b.width) AS INTEGER), 4) AS bin FROM scored s, b)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + g.bin * b.width AS low, b.lo + g.bin * b.width + b.width AS high,
       (SELECT count(*) FROM binned x WHERE x.bin = g.bin) AS count
FROM b, range(0, 5) g(bin)
