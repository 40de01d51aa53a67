-- GPA and completion rate of the train and the test split in thirty shared bins.
-- uses: labelled_rows
WITH binned AS (
    SELECT feature, data_split AS own_split, min(x) OVER (PARTITION BY feature) AS lo,
        max(x) OVER (PARTITION BY feature) AS hi,
        CASE WHEN hi = lo THEN 0 ELSE least(floor(round(30 * (x - lo) / (hi - lo), 6)), 29) END AS own_bin
    FROM (UNPIVOT labelled_rows ON term_gpa, credit_completion_rate INTO NAME feature VALUE x)
    WHERE data_split <> 'validation'
)
SELECT feature, data_split, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
    count(*) FILTER (own_bin = bin_no AND own_split = data_split) AS n_rows
FROM (SELECT *, unnest(['train', 'test']) AS data_split FROM (SELECT *, unnest(range(30)) AS bin_no FROM binned))
GROUP BY ALL
