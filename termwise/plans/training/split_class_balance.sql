-- Size, class balance and class weights of each time split.
-- uses: labelled_rows
SELECT data_split, count(*) AS n_rows, count(DISTINCT student_id) AS n_students,
    count(*) FILTER (persisted_next_term = 1) AS n_positive, n_rows - n_positive AS n_negative,
    n_negative / nullif(n_positive, 0) AS scale_pos_weight, n_rows / nullif(2 * n_positive, 0) AS positive_weight,
    n_rows / nullif(2 * n_negative, 0) AS negative_weight
FROM labelled_rows
GROUP BY data_split
