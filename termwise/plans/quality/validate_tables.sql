-- The number of findings of each of the eleven checks.
-- uses: duplicate_keys, orphan_references, row_check_failures, contradicted_lines
SELECT check_name, sum(n)::BIGINT AS failing_rows, sum(n) = 0 AS passed
FROM (
    SELECT check_name, 1 AS n FROM duplicate_keys
    UNION ALL SELECT check_name, n_rows FROM orphan_references
    UNION ALL SELECT check_name, 1 FROM row_check_failures WHERE fails
    UNION ALL SELECT 'label_matches_term_order_adjacency', count(*) FROM contradicted_lines
    UNION ALL SELECT unnest([
        'duplicate_enrollment_rows', 'duplicate_student_term_number', 'orphaned_enrollment_student',
        'orphaned_enrollment_term', 'invalid_gpa_range', 'credits_completed_exceeds_attempted', 'negative_values',
        'missing_required_fields', 'graduating_or_censored_has_label', 'active_row_missing_label'
    ]), 0
)
GROUP BY check_name
