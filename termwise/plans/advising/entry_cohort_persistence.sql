-- Each entry cohort in each term from its entry on.
-- uses: loaded_enrollments
SELECT entry_term_id, term.term_order - entry.term_order AS terms_since_entry,
    count(DISTINCT student.student_id) AS cohort_size,
    count(*) FILTER (taken.term_order = term.term_order) AS n_enrolled, n_enrolled / cohort_size AS enrolled_rate,
    count(DISTINCT taken.student_id) FILTER (is_graduating_term = 1) AS n_graduated
FROM loaded_students AS student
JOIN terms AS entry ON entry.term_id = entry_term_id
JOIN terms AS term ON term.term_order >= entry.term_order
LEFT JOIN loaded_enrollments AS taken
    ON taken.student_id = student.student_id AND taken.term_order BETWEEN entry.term_order AND term.term_order
GROUP BY entry_term_id, terms_since_entry
