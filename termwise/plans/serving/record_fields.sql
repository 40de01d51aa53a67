-- One row per submitted record and required field, with its value and whether that is allowed.
-- uses: request_records
WITH rules(field, kind, low, high, choices) AS (VALUES
    ('term_number', 'whole', 1, NULL, NULL),
    ('enrollment_intensity', 'text', NULL, NULL, ['full_time', 'part_time']),
    ('credits_attempted', 'whole', 0, 30, NULL),
    ('credits_completed', 'whole', 0, 30, NULL),
    ('credit_completion_rate', 'number', 0, 1, NULL),
    ('cumulative_credits_attempted', 'whole', 0, NULL, NULL),
    ('cumulative_credits_completed', 'whole', 0, NULL, NULL),
    ('cumulative_credit_completion_rate', 'number', 0, 1, NULL),
    ('term_gpa', 'number', 0, 4, NULL),
    ('cumulative_gpa', 'number', 0, 4, NULL),
    ('gpa_change', 'number', -4, 4, NULL),
    ('academic_momentum', 'number', -4, 4, NULL),
    ('courses_withdrawn', 'whole', 0, 20, NULL),
    ('cumulative_withdrawals', 'whole', 0, NULL, NULL),
    ('courses_repeated', 'whole', 0, 20, NULL),
    ('cumulative_repeats', 'whole', 0, NULL, NULL),
    ('advising_contact_flag', 'flag', 0, 1, NULL),
    ('financial_aid_flag', 'flag', 0, 1, NULL),
    ('prior_term_enrolled_flag', 'flag', 0, 1, NULL),
    ('program', 'text', NULL, NULL,
        ['Business', 'Engineering', 'Social Sciences', 'Biology', 'Computer Science', 'Undeclared']),
    ('entry_type', 'text', NULL, NULL, ['first_time', 'transfer'])
), cells AS (
    SELECT *, unnest((SELECT list(field) FROM rules)) AS field
    FROM (SELECT request_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
        FROM request_records)
)
SELECT request_id, record_no, field,
    json_type(record, '$.record_id') AS record_id_type, record ->> '$.record_id' AS record_id_text,
    json_type(record, '$.' || field) AS json_kind, record ->> ('$.' || field) AS text,
    CASE WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR (json_kind = 'VARCHAR' AND kind <> 'flag' AND regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?'))
        THEN text::DOUBLE END AS number,
    (CASE kind WHEN 'text' THEN list_contains(choices, text)
        ELSE number BETWEEN low AND coalesce(high, 1e308) AND (kind = 'number' OR number = floor(number)) END) IS TRUE
        AS is_allowed
FROM cells JOIN rules USING (field)
