-- The loaded responses with their fixed fields cleaned.
SELECT response_id, round_id, answers,
    nullif(nullif(trim(COLUMNS(* EXCLUDE (response_id, round_id, answers)), e' \t'), ''), 'NA')
FROM form_responses
