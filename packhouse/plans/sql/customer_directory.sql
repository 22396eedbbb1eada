WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY nome ORDER BY sent_at NULLS FIRST, response_id) AS place
    FROM {timed_responses} WHERE nome IS NOT NULL
)
SELECT nome, arg_max(celular, place) AS celular, arg_max(email, place) AS email, arg_max(pagamento, place) AS pagamento,
    arg_max(endereco, place) AS endereco,
    arg_max_null(bairro, place) FILTER (ranked.endereco IS NOT NULL) AS bairro,
    arg_max_null(cep, place) FILTER (ranked.endereco IS NOT NULL) AS cep,
    min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS n_responses
FROM ranked
GROUP BY nome
