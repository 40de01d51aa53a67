-- The calendar and the year after it, with the delivered lines and students of each term.
WITH last_year AS (SELECT * FROM terms ORDER BY term_order DESC LIMIT 3), extended AS (
    SELECT *, false AS is_added FROM terms
    UNION ALL
    SELECT (term_id[:4]::INT + 1) || term_id[5:], term_order + 3,
        CASE term_id[5:] WHEN 'SP' THEN 'Spring' WHEN 'SU' THEN 'Summer' ELSE 'Fall' END || ' term '
            || (term_id[:4]::INT + 1),
        true
    FROM last_year
)
SELECT extended.*, count(DISTINCT line_id) AS n_lines, count(DISTINCT student_id) AS n_students
FROM extended LEFT JOIN enrollments USING (term_id)
GROUP BY ALL
