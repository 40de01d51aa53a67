-- Predicted risk in thirty equal bins.
-- uses: score_cohort
WITH binned AS (
    SELECT min(risk_probability) OVER () AS lo, max(risk_probability) OVER () AS hi,
        CASE WHEN hi = lo THEN 0
            ELSE least(floor(round(30 * (risk_probability - lo) / (hi - lo), 6)), 29) END AS own_bin
    FROM score_cohort
)
SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
    count(*) FILTER (own_bin = bin_no) AS n_rows
FROM (SELECT *, unnest(range(30)) AS bin_no FROM binned)
GROUP BY ALL
