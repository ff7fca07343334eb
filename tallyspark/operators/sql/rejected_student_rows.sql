-- Sheet rows not kept by the load, with the reason.
WITH firsts AS (
    SELECT id_student, min(sheet_row) AS first_row FROM student
    WHERE id_student IS NOT NULL AND surname IS NOT NULL AND name IS NOT NULL AND average_score IS NOT NULL
    GROUP BY id_student)
SELECT s.sheet_row, s.id_student,
       CASE WHEN s.id_student IS NULL THEN 'blank_key'
            WHEN s.surname IS NULL OR s.name IS NULL OR s.average_score IS NULL THEN 'missing_required'
            ELSE 'duplicate_key' END AS reason
FROM student s LEFT JOIN firsts f ON s.id_student = f.id_student
WHERE s.id_student IS NULL OR s.surname IS NULL OR s.name IS NULL OR s.average_score IS NULL
   OR s.sheet_row <> f.first_row
