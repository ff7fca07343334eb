-- Half-up two-place mean score per education level id.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
, means AS (SELECT id_level, (CASE WHEN sum(average_score::DECIMAL(28,10)) >= 0
             THEN floor((2 * 100 * sum(average_score::DECIMAL(28,10)) + count(*))::DOUBLE / (2 * count(*)))
             ELSE -floor((2 * 100 * -sum(average_score::DECIMAL(28,10)) + count(*))::DOUBLE / (2 * count(*))) END) / 100.0 AS avg_score FROM loaded GROUP BY id_level)
SELECT m.id_level, l.name_level, m.avg_score
FROM means m JOIN level_of_education l ON m.id_level = l.id_level
ORDER BY m.avg_score DESC
