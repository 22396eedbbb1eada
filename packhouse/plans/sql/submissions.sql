-- The identity fields of every response, with the first response that shares all of them.
SELECT response_id, round_id,
    min(response_id) OVER (PARTITION BY round_id, ts, nome, celular, email, endereco, bairro, cep, pagamento)
        AS submission_id,
    ts, nome, celular, email, endereco, bairro, cep, pagamento
FROM {cleaned_responses}
