-- Size and attrition of each risk category in each time split.
-- uses: scored_rows
SELECT data_split, risk_category, count(*) AS n_rows, count(*) / all_rows AS row_share,
    avg(1 - persisted_next_term) AS attrition_rate,
    sum(1 - persisted_next_term) / nullif(all_leavers, 0) AS share_of_leavers
FROM scored_rows
JOIN (
    SELECT data_split, count(*) AS all_rows, sum(1 - persisted_next_term) AS all_leavers FROM scored_rows GROUP BY ALL
) USING (data_split)
GROUP BY data_split, risk_category, all_rows, all_leavers
