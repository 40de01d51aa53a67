-- Every saved model's raw probability on the validation split.
-- uses: all_model_scores, labelled_rows
WITH ranked AS (
    SELECT model_version, persisted_next_term AS y, raw_probability AS p, (p >= 0.5)::INT AS guess,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM all_model_scores JOIN labelled_rows USING (student_id, term_id)
    WHERE data_split = 'validation'
    WINDOW rising AS (PARTITION BY model_version ORDER BY round(raw_probability, 12))
), measured AS (
    SELECT model_version, model_type, count(y) AS n_samples,
        (avg(mean_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS roc_auc,
        coalesce(2 * sum(y * guess) / nullif(sum(y + guess), 0), 0) AS f1_score,
        coalesce(avg(y) FILTER (guess = 1), 0) AS precision_score,
        coalesce(avg(guess) FILTER (y = 1), 0) AS recall_score,
        avg((p - y) * (p - y)) AS brier_score
    FROM model_versions LEFT JOIN ranked USING (model_version)
    GROUP BY ALL
)
SELECT *,
    list_filter([
        CASE WHEN round(brier_score, 12) = min(round(brier_score, 12)) OVER () THEN 'brier_score' END,
        CASE WHEN round(f1_score, 12) = max(round(f1_score, 12)) OVER () THEN 'f1_score' END,
        CASE WHEN round(precision_score, 12) = max(round(precision_score, 12)) OVER () THEN 'precision_score' END,
        CASE WHEN round(recall_score, 12) = max(round(recall_score, 12)) OVER () THEN 'recall_score' END,
        CASE WHEN round(roc_auc, 12) = max(round(roc_auc, 12)) OVER () THEN 'roc_auc' END
    ], lambda name: name IS NOT NULL) AS best_in,
    roc_auc IS NOT NULL AND row_number() OVER (ORDER BY round(roc_auc, 12) DESC, model_version) = 1 AS is_selected
FROM measured
