SELECT round_id, row_number() OVER (PARTITION BY round_id ORDER BY cep_key NULLS LAST, response_id) AS place,
    response_id, cep
FROM {postcode_key}
