-- The headcounts that approx_distinct_students estimates.
SELECT period.grain, period.name AS period_name, count(*) AS n_rows, count(DISTINCT student_id) AS n_students
FROM (
    SELECT student_id,
        unnest([{grain: 'term', name: term_id}, {grain: 'year', name: term_id[:4]}, {grain: 'all', name: 'all'}])
            AS period
    FROM enrollments SEMI JOIN terms USING (term_id)
    WHERE student_id IS NOT NULL
)
GROUP BY ALL
