SELECT response_id, round_id, cep,
    CASE WHEN regexp_full_match(replace(cep, '-', ''), '\d*\.?\d*')
        THEN try_cast(replace(cep, '-', '') AS DOUBLE) END AS cep_key
FROM {cleaned_responses}
