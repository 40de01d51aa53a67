-- Counts, shares and codes of the categories in each time split.
-- uses: labelled_rows
SELECT data_split, feature, category,
    list_position(CASE feature WHEN 'entry_type' THEN ['first_time', 'transfer']
        ELSE ['Business', 'Engineering', 'Social Sciences', 'Biology', 'Computer Science', 'Undeclared'] END,
        category) - 1
        AS category_code,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY data_split, feature) AS proportion
FROM (UNPIVOT labelled_rows ON program, entry_type INTO NAME feature VALUE category)
GROUP BY data_split, feature, category
