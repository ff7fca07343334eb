-- All students holding the top score of their study-form id.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT t.id_type, t.name_type, s.id_student, s.surname, s.name, s.average_score
FROM loaded s JOIN types_of_training t ON s.id_type = t.id_type
WHERE s.average_score = (SELECT max(s2.average_score) FROM loaded s2 WHERE s2.id_type = s.id_type)
