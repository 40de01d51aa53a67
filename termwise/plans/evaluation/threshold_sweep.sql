-- Confusion counts on the test split at every whole percentage.
-- uses: scored_rows
SELECT pct::INT AS threshold_pct,
    count(*) FILTER (persisted_next_term = 0 AND persistence_probability < pct / 100) AS tn,
    count(*) FILTER (persisted_next_term = 0 AND persistence_probability >= pct / 100) AS fp,
    count(*) FILTER (persisted_next_term = 1 AND persistence_probability < pct / 100) AS fn,
    count(*) FILTER (persisted_next_term = 1 AND persistence_probability >= pct / 100) AS tp,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    fp / greatest(fp + tn, 1) AS false_positive_rate, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM range(101) AS thresholds(pct) LEFT JOIN scored_rows ON data_split = 'test'
GROUP BY pct
