-- Headcount per field-of-study name over students whose direction id matches.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT d.name_direction, count(*) AS count_students
FROM loaded s JOIN direction d ON s.id_direction = d.id_direction
GROUP BY d.name_direction
