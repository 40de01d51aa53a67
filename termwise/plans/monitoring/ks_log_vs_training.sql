-- Kolmogorov-Smirnov distance of every numeric input between the train split and the whole log.
-- uses: input_values, logged_values
WITH samples AS (
    SELECT feature, number, 1 AS a FROM input_values WHERE term_order <= 12 AND persisted_next_term IS NOT NULL
    UNION ALL
    SELECT feature, number, 0 FROM logged_values WHERE number IS NOT NULL
), steps AS (
    SELECT feature, a,
        abs(sum(a) OVER rising / nullif(sum(a) OVER whole, 0)
            - sum(1 - a) OVER rising / nullif(sum(1 - a) OVER whole, 0)) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY number)
)
SELECT feature, max(gap) AS ks_statistic, count(*) FILTER (a = 1) AS n_train, count(*) FILTER (a = 0) AS n_logged
FROM model_inputs LEFT JOIN steps USING (feature)
WHERE is_numeric
GROUP BY feature
