-- Every roster row's id and name.
SELECT id_emp, full_name FROM staff
