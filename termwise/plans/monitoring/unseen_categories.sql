-- Logged categories that are not in the baseline of the version that scored them.
-- uses: saved_bins, logged_values
SELECT *
FROM (
    SELECT model_version, feature, text AS category, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY model_version, feature) AS traffic_share, min(id) AS first_id
    FROM logged_values SEMI JOIN saved_bins USING (model_version, feature)
    WHERE text IS NOT NULL
    GROUP BY model_version, feature, text
) ANTI JOIN saved_bins USING (model_version, feature, category)
