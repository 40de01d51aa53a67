-- Headline figures.
-- uses: loaded_enrollments
SELECT count(DISTINCT student_id) AS n_students, count(*) AS n_rows, count(persisted_next_term) AS n_labelled,
    avg(persisted_next_term) AS persistence_rate
FROM loaded_enrollments
