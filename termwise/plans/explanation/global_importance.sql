-- The inputs by their mean absolute contribution on the test split.
-- uses: explain_linear
SELECT feature, avg(abs(contribution)) AS mean_abs_contribution,
    (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, input_no))::INT AS importance_rank, count(*) AS n_rows
FROM explain_linear JOIN model_inputs USING (feature)
GROUP BY feature, input_no
