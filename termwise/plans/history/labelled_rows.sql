-- The feature rows that have a label, with their time split.
-- uses: feature_table
SELECT *, CASE WHEN term_order <= 12 THEN 'train' WHEN term_order <= 14 THEN 'validation' ELSE 'test' END AS data_split
FROM feature_table
WHERE persisted_next_term IS NOT NULL
