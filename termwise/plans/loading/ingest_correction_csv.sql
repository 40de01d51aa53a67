-- Correction lines as typed rows. One pattern describes a well-formed line.
WITH grammar AS (
    SELECT '("(?:[^"]|"")*"|[^",]*)' AS any_text,
        '(|""|-?[0-9]+(\.0+)?|"-?[0-9]+(\.0+)?")' AS whole,
        '(|""|-?[0-9]+(\.[0-9]+)?|"-?[0-9]+(\.[0-9]+)?")' AS fractional
), data_lines AS (
    SELECT DISTINCT line_id, file_name, regexp_replace(line_text, '\r$', '') AS record
    FROM correction_lines
    WHERE record <> '' AND split_part(record, ',', 1) NOT IN ('student_id', '"student_id"')
), split_lines AS (
    SELECT line_id, file_name,
        regexp_full_match(record, (
            SELECT concat_ws(',', any_text, any_text, whole, any_text, whole, whole, fractional)
                || repeat(',' || whole, 7)
            FROM grammar
        )) AS fits,
        list_transform(
            regexp_extract_all(record || ',', (SELECT any_text || ',' FROM grammar), 1),
            lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        ) AS fields
    FROM data_lines
), judged AS (
    SELECT line_id, file_name,
        NOT fits OR len(list_filter(
            list_select(fields, [3, 5, 6, 8, 9, 10, 11, 12, 13, 14]),
            lambda field: try_cast(field AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
        )) > 0 AS is_malformed,
        CASE WHEN NOT is_malformed THEN fields END AS f
    FROM split_lines
)
SELECT line_id, file_name, is_malformed, f[1] AS student_id, f[2] AS term_id, f[3]::DOUBLE::INT AS term_number,
    f[4] AS enrollment_intensity, f[5]::DOUBLE::INT AS credits_attempted, f[6]::DOUBLE::INT AS credits_completed,
    f[7]::DOUBLE AS term_gpa, f[8]::DOUBLE::INT AS courses_withdrawn, f[9]::DOUBLE::INT AS courses_repeated,
    f[10]::DOUBLE::INT AS advising_contact_flag, f[11]::DOUBLE::INT AS financial_aid_flag,
    f[12]::DOUBLE::INT AS is_graduating_term, f[13]::DOUBLE::INT AS censored_flag,
    f[14]::DOUBLE::INT AS persisted_next_term
FROM judged
