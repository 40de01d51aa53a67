-- Each term after the train split against the train split's baseline.
-- uses: drift_reference
WITH shares AS (
    SELECT term_order, feature, bin_no, greatest(proportion, 1e-4) AS expected, count(*) AS n_current_rows,
        greatest(avg(coalesce(
            text = category, coalesce(number >= bin_low, true) AND coalesce(number < bin_high, true)
        )::INT), 1e-4) AS actual
    FROM input_values JOIN drift_reference USING (feature)
    WHERE term_order > 12
    GROUP BY ALL
)
SELECT term_order, feature, sum((actual - expected) * ln(actual / expected)) FILTER (n_current_rows >= 30) AS psi,
    CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_shift' WHEN psi >= 0.25 THEN 'significant_shift'
        ELSE 'insufficient_data' END AS status,
    n_current_rows
FROM shares
GROUP BY term_order, feature, n_current_rows
