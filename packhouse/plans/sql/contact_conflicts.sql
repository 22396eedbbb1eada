WITH given AS (
    UNPIVOT (SELECT * EXCLUDE (answers) FROM {cleaned_responses} SEMI JOIN form_rounds USING (round_id))
    ON celular, email, endereco, bairro, cep, pagamento INTO NAME field VALUE value
), printed AS (
    UNPIVOT {slip_summaries} ON celular, email, endereco, bairro, cep, pagamento INTO NAME field VALUE slip_value
)
SELECT round_id, nome, field, count(DISTINCT value) AS n_values, slip_value,
    arg_max(value, given.response_id) AS newest_value, slip_value IS DISTINCT FROM newest_value AS stale
FROM given LEFT JOIN printed USING (round_id, nome, field)
WHERE nome IS NOT NULL
GROUP BY round_id, nome, field, slip_value
HAVING n_values > 1
