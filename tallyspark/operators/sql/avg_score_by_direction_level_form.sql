-- Half-up two-place mean score per (field, level, form) name triple.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT d.name_direction, l.name_level, t.name_type, (CASE WHEN sum(average_score::DECIMAL(28,10)) >= 0
             THEN floor((2 * 100 * sum(average_score::DECIMAL(28,10)) + count(*))::DOUBLE / (2 * count(*)))
             ELSE -floor((2 * 100 * -sum(average_score::DECIMAL(28,10)) + count(*))::DOUBLE / (2 * count(*))) END) / 100.0 AS avg_score
FROM loaded s
JOIN direction d ON s.id_direction = d.id_direction
JOIN level_of_education l ON s.id_level = l.id_level
JOIN types_of_training t ON s.id_type = t.id_type
GROUP BY d.name_direction, l.name_level, t.name_type
