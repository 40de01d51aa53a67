-- The 100 train rows with the lowest seeded hashes.
-- uses: labelled_rows
SELECT (row_number() OVER (ORDER BY sha256('42|' || student_id || '|' || term_id)))::INT AS sample_no,
    student_id, term_id, program, term_gpa, cumulative_gpa
FROM labelled_rows
WHERE data_split = 'train'
QUALIFY sample_no <= 100
