-- Best student per field-of-study name: top score, then lowest id.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT name_direction, id_student, surname, name, average_score
FROM (SELECT d.name_direction, s.*, row_number() OVER (PARTITION BY d.name_direction
                                                       ORDER BY s.average_score DESC, s.id_student) AS rn
      FROM loaded s JOIN direction d ON s.id_direction = d.id_direction)
WHERE rn = 1
