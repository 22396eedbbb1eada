SELECT round_id, nome, response_id, celular, email, endereco, bairro, cep, pagamento, entrega
FROM {slip_summaries}
