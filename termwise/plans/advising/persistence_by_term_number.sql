-- Persistence by term number, where at least 20 rows are labelled.
-- uses: loaded_enrollments
SELECT term_number, count(persisted_next_term) AS n_students, avg(persisted_next_term) AS persistence_rate
FROM loaded_enrollments
GROUP BY term_number
HAVING n_students >= 20
