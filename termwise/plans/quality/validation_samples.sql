-- The five failures of each check with the lowest line ids, and the lines that show them.
-- uses: validate_tables
WITH failures AS (
    SELECT check_name, line_id, count(*) AS n_rows
    FROM (
        SELECT check_name, line_id FROM row_check_failures WHERE fails
        UNION ALL SELECT 'label_matches_term_order_adjacency', line_id FROM contradicted_lines
        UNION ALL SELECT 'orphaned_enrollment_student', line_id FROM enrollments ANTI JOIN students USING (student_id)
        UNION ALL SELECT 'orphaned_enrollment_term', line_id FROM enrollments ANTI JOIN terms USING (term_id)
    )
    GROUP BY ALL
    UNION ALL
    SELECT 'duplicate_enrollment_rows', min(line_id), count(*)
    FROM enrollments GROUP BY student_id, term_id HAVING count(*) > 1
    UNION ALL
    SELECT 'duplicate_student_term_number', min(line_id), count(*)
    FROM enrollments GROUP BY student_id, term_number HAVING count(*) > 1
)
SELECT check_name, (row_number() OVER (PARTITION BY check_name ORDER BY line_id))::INT AS sample_no, failing_rows,
    n_rows, line_id, student_id, term_id, term_number, enrollment_intensity, credits_attempted, credits_completed,
    nullif(term_gpa, 'NaN'::DOUBLE) AS term_gpa, courses_withdrawn, courses_repeated, is_graduating_term, censored_flag,
    persisted_next_term
FROM failures JOIN validate_tables USING (check_name) JOIN (SELECT DISTINCT * FROM enrollments) USING (line_id)
QUALIFY sample_no <= 5
