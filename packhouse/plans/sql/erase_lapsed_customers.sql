WITH judged AS (
    SELECT *,
        if(nome IS NULL, delivery_date, max(delivery_date) OVER (PARTITION BY hub_id, nome)) < DATE '2024-06-01'
            AS erased
    FROM {consolidated_responses} JOIN form_rounds USING (round_id)
)
SELECT round_id, row_no, source, erased,
    CASE WHEN NOT erased THEN COLUMNS(['nome', 'celular', 'email', 'endereco', 'bairro', 'cep']) END,
    n_answers
FROM judged
