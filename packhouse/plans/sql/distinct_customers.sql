SELECT round_id, row_number() OVER (PARTITION BY round_id ORDER BY min(response_id)) AS place,
    nome, min(response_id) AS response_id
FROM {cleaned_responses}
GROUP BY round_id, nome
