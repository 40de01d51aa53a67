-- Kolmogorov-Smirnov test of GPA and completion rate between the train and the test split.
-- uses: labelled_rows
WITH steps AS (
    SELECT feature, data_split,
        abs(sum(a) OVER rising / nullif(sum(a) OVER whole, 0)
            - sum(1 - a) OVER rising / nullif(sum(1 - a) OVER whole, 0)) AS gap
    FROM (
        SELECT *, (data_split = 'train')::INT AS a
        FROM (UNPIVOT labelled_rows ON term_gpa, credit_completion_rate INTO NAME feature VALUE number)
        WHERE data_split <> 'validation'
    )
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY number)
), distances AS (
    SELECT feature, max(gap) AS ks_statistic, count(*) FILTER (data_split = 'train') AS n_train,
        count(*) FILTER (data_split = 'test') AS n_test,
        ks_statistic ^ 2 * n_train * n_test / (n_train + n_test) AS square
    FROM (VALUES ('term_gpa'), ('credit_completion_rate')) AS watched(feature) LEFT JOIN steps USING (feature)
    GROUP BY feature
)
SELECT feature, ks_statistic, CASE WHEN square = 0 THEN 1 WHEN series < 1e-300 THEN 0 ELSE series END AS p_value,
    n_train, n_test
FROM (SELECT *, list_sum([2 * (-1) ^ (k - 1) * exp(-2 * k * k * square) FOR k IN range(1, 5000)]) AS series
    FROM distances)
