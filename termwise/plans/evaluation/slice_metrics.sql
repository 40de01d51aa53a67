-- All metrics of the serving model per slice: the test split, each demographic group in it, each term and program.
-- uses: scored_rows
WITH sliced AS (
    SELECT persisted_next_term AS y, persistence_probability AS p, NULL::INT AS term_order,
        unnest(['test', 'age_band', 'gender', 'first_gen_flag', 'distance_from_campus_band']) AS dimension,
        unnest([NULL, age_band, gender, first_gen_flag::VARCHAR, distance_from_campus_band]) AS group_value
    FROM scored_rows
    WHERE data_split = 'test'
    UNION ALL
    SELECT persisted_next_term, persistence_probability, term_order, 'program', unnest([NULL, program]) FROM scored_rows
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank, avg(y) OVER falling AS precision_at_cut
    FROM sliced
    WINDOW rising AS (PARTITION BY term_order, dimension, group_value ORDER BY round(p, 12)),
        falling AS (PARTITION BY term_order, dimension, group_value ORDER BY round(p, 12) DESC)
)
SELECT term_order, dimension, group_value, avg(p) AS mean_probability, min(y) = max(y) AS one_class,
    count(*) AS n_samples, avg(y) AS positive_rate,
    count(*) FILTER (y = 0 AND p < 0.5) AS tn, count(*) FILTER (y = 0 AND p >= 0.5) AS fp,
    count(*) FILTER (y = 1 AND p < 0.5) AS fn, count(*) FILTER (y = 1 AND p >= 0.5) AS tp,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    (avg(mean_rank) FILTER (y = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc,
    CASE WHEN NOT one_class THEN avg(precision_at_cut) FILTER (y = 1) END AS average_precision,
    avg((p - y) * (p - y)) AS brier_score
FROM ranked
GROUP BY term_order, dimension, group_value
