-- Every delivered student line with the columns that break a rule.
SELECT *, list_sort(list_filter([
        CASE WHEN student_id IS NULL THEN 'student_id' END,
        CASE WHEN (entry_type IN ('first_time', 'transfer')) IS NOT TRUE THEN 'entry_type' END,
        CASE WHEN program IS NULL THEN 'program' END,
        CASE WHEN (entry_term_id IN (SELECT term_id FROM terms)) IS NOT TRUE THEN 'entry_term_id' END,
        CASE WHEN (expected_program_terms > 0) IS NOT TRUE THEN 'expected_program_terms' END,
        CASE WHEN age_band IS NULL THEN 'age_band' END,
        CASE WHEN gender IS NULL THEN 'gender' END,
        CASE WHEN (first_gen_flag IN (0, 1)) IS NOT TRUE THEN 'first_gen_flag' END,
        CASE WHEN distance_from_campus_band IS NULL THEN 'distance_from_campus_band' END
    ], lambda name: name IS NOT NULL)) AS broken_columns
FROM students
