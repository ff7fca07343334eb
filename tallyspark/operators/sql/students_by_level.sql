-- Headcount per education level id, named, largest first.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
, counts AS (SELECT id_level, count(*) AS count_students FROM loaded GROUP BY id_level)
SELECT c.id_level, l.name_level, c.count_students
FROM counts c JOIN level_of_education l ON c.id_level = l.id_level
ORDER BY c.count_students DESC
