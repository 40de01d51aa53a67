-- The 21 model inputs in their order.
SELECT feature, input_no, input_no <= 19 AS is_numeric
FROM unnest([
    'term_number', 'enrollment_intensity_numeric', 'credits_attempted', 'credits_completed', 'credit_completion_rate',
    'cumulative_credits_attempted', 'cumulative_credits_completed', 'cumulative_credit_completion_rate', 'term_gpa',
    'cumulative_gpa', 'gpa_change', 'academic_momentum', 'courses_withdrawn', 'cumulative_withdrawals',
    'courses_repeated', 'cumulative_repeats', 'advising_contact_flag', 'financial_aid_flag',
    'prior_term_enrolled_flag', 'program', 'entry_type'
]) WITH ORDINALITY AS listed(feature, input_no)
