-- The logged payloads as one column per model input.
-- uses: logged_values
SELECT id, model_version, x[1] AS term_number, x[2] AS enrollment_intensity_numeric, x[3] AS credits_attempted,
    x[4] AS credits_completed, x[5] AS credit_completion_rate, x[6] AS cumulative_credits_attempted,
    x[7] AS cumulative_credits_completed, x[8] AS cumulative_credit_completion_rate, x[9] AS term_gpa,
    x[10] AS cumulative_gpa, x[11] AS gpa_change, x[12] AS academic_momentum, x[13] AS courses_withdrawn,
    x[14] AS cumulative_withdrawals, x[15] AS courses_repeated, x[16] AS cumulative_repeats,
    x[17] AS advising_contact_flag, x[18] AS financial_aid_flag, x[19] AS prior_term_enrolled_flag,
    texts[20] AS program, texts[21] AS entry_type
FROM (
    SELECT id, model_version, list(number ORDER BY input_no) AS x, list(text ORDER BY input_no) AS texts
    FROM logged_values
    GROUP BY ALL
)
