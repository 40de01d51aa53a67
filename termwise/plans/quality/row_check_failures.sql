-- Every delivered line, copies included, once per row check, with whether it fails.
SELECT line_id, student_id, term_id, received_at, verdict.name AS check_name, verdict.fails IS TRUE AS fails
FROM (
    SELECT *, unnest([
        {name: 'invalid_gpa_range', fails: NOT isnan(term_gpa) AND term_gpa NOT BETWEEN 0 AND 4},
        {name: 'credits_completed_exceeds_attempted', fails: credits_completed > credits_attempted},
        {name: 'negative_values',
            fails: list_min([credits_attempted, credits_completed, courses_withdrawn, courses_repeated]) < 0},
        {name: 'missing_required_fields', fails: isnan(term_gpa) OR enrollment_intensity IS NULL
            OR list_count([term_gpa, credits_attempted, credits_completed]) < 3},
        {name: 'graduating_or_censored_has_label',
            fails: list_contains([is_graduating_term, censored_flag], 1) AND persisted_next_term IS NOT NULL},
        {name: 'active_row_missing_label', fails: [is_graduating_term, censored_flag] = [0, 0]
            AND persisted_next_term IS NULL}
    ]) AS verdict
    FROM enrollments
)
