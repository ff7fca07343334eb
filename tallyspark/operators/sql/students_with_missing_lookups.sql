-- Loaded students with a null or dangling field, level or form id.
WITH loaded AS (
    SELECT id_student, id_level, id_direction, id_type, surname, name, patronymic, average_score
    FROM (SELECT *, row_number() OVER (PARTITION BY id_student ORDER BY sheet_row) AS rn
          FROM student
          WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL
            AND average_score IS NOT NULL)
    WHERE rn = 1)
SELECT s.id_student, s.surname, s.name, s.id_direction, s.id_level, s.id_type,
       s.id_direction NOT IN (SELECT id_direction FROM direction) OR s.id_direction IS NULL AS missing_direction,
       s.id_level NOT IN (SELECT id_level FROM level_of_education) OR s.id_level IS NULL AS missing_level,
       s.id_type NOT IN (SELECT id_type FROM types_of_training) OR s.id_type IS NULL AS missing_form
FROM loaded s
WHERE s.id_direction IS NULL OR s.id_direction NOT IN (SELECT id_direction FROM direction)
   OR s.id_level IS NULL OR s.id_level NOT IN (SELECT id_level FROM level_of_education)
   OR s.id_type IS NULL OR s.id_type NOT IN (SELECT id_type FROM types_of_training)
