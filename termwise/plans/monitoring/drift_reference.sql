-- Decile bins and category shares of the train split.
-- uses: input_values
WITH train AS (
    SELECT *, count(*) OVER (PARTITION BY feature) AS n
    FROM input_values WHERE term_order <= 12 AND persisted_next_term IS NOT NULL
), edges AS (
    SELECT feature, list_sort(list_distinct(list_transform(
        quantile_cont(number, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]), lambda q: round(q, 9) + 0
    )))[2:-2] AS inner_edges
    FROM model_inputs LEFT JOIN train USING (feature)
    WHERE is_numeric
    GROUP BY feature
), bins AS (
    SELECT feature, bin_no, inner_edges[bin_no] AS bin_low, inner_edges[bin_no + 1] AS bin_high
    FROM (SELECT *, unnest(range(coalesce(len(inner_edges), 0) + 1))::INT AS bin_no FROM edges)
)
SELECT feature, bin_no, 'numeric' AS feature_type, bin_low, bin_high, NULL::VARCHAR AS category,
    count(*) FILTER (coalesce(number >= bin_low, true) AND coalesce(number < bin_high, true)) / max(n) AS proportion,
    count(n) AS n_reference_rows
FROM bins LEFT JOIN train USING (feature)
GROUP BY feature, bin_no, bin_low, bin_high
UNION ALL
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, text) - 1)::INT, 'categorical', NULL,
    NULL,
    text, count(*) / n, n
FROM train
WHERE text IS NOT NULL
GROUP BY feature, text, n
