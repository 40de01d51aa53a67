-- Mean withdrawals and repeats by term number and by program.
-- uses: labelled_rows
SELECT CASE WHEN grouping(program) = 0 THEN 'program' ELSE 'term_number' END AS dimension,
    coalesce(program, term_number::VARCHAR) AS group_value, metric, avg(courses) AS mean_count, count(*) AS n_rows
FROM (UNPIVOT labelled_rows ON courses_withdrawn, courses_repeated INTO NAME metric VALUE courses)
GROUP BY GROUPING SETS ((program, metric), (term_number, metric))
