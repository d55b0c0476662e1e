-- Emails held by more than one student or teacher.
SELECT 'students' AS table_name, email, count(*)::BIGINT AS row_count, list_sort(list(student_id)) AS ids
FROM students WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'teachers', email, count(*)::BIGINT, list_sort(list(teacher_id))
FROM teachers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
