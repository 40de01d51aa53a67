-- Ids that enrollment lines use but that were never delivered.
SELECT 'orphaned_enrollment_student' AS check_name, student_id AS missing_id, count(*) AS n_rows,
    min(line_id) AS first_line_id
FROM enrollments ANTI JOIN students USING (student_id)
GROUP BY student_id
UNION ALL
SELECT 'orphaned_enrollment_term', term_id, count(*), min(line_id)
FROM enrollments ANTI JOIN terms USING (term_id)
GROUP BY term_id
