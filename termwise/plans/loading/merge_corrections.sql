-- The loaded enrollments after each key's latest valid correction.
-- uses: loaded_enrollments, ingest_correction_csv
WITH winners AS (
    SELECT * EXCLUDE (line_id, file_name, is_malformed)
    FROM ingest_correction_csv
    WHERE student_id IN (SELECT student_id FROM loaded_students) AND term_id IN (SELECT term_id FROM terms)
        AND term_number > 0 AND enrollment_intensity IN ('full_time', 'part_time') AND term_gpa BETWEEN 0 AND 4
        AND COLUMNS('^(credits|courses)_') >= 0 AND COLUMNS('_flag$|^is_graduating_term$') IN (0, 1)
        AND coalesce(persisted_next_term, 0) IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY student_id, term_id ORDER BY line_id DESC) = 1
)
SELECT *, 'updated' AS origin FROM winners SEMI JOIN loaded_enrollments USING (student_id, term_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN loaded_enrollments USING (student_id, term_id)
UNION ALL
SELECT * EXCLUDE (line_id, received_at, term_order), 'kept'
FROM loaded_enrollments ANTI JOIN winners USING (student_id, term_id)
