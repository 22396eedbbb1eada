-- The rows of the 104-column sheet in the shape of loaded responses.
SELECT row_id AS response_id, round_id, ts, nome, celular, email, endereco, bairro, cep, pagamento,
    NULL::VARCHAR AS entrega, NULL::VARCHAR AS cesta, list_value(*COLUMNS('^x\d+$')) AS answers
FROM wide_responses
