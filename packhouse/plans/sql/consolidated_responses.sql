-- Every round's submissions from the first source that has them, numbered and cleaned.
WITH kept AS {current_downloads},
chosen AS (
    SELECT 'export' AS source, * FROM {downloaded_responses}
    UNION ALL BY NAME
    SELECT 'responses' AS source, * FROM form_responses ANTI JOIN kept USING (round_id)
    UNION ALL BY NAME
    SELECT 'wide' AS source, * FROM {wide_sheet_rows}
    ANTI JOIN kept USING (round_id) ANTI JOIN form_responses USING (round_id)
)
SELECT round_id, row_number() OVER (PARTITION BY round_id ORDER BY response_id) AS row_no, source,
    nullif(nullif(trim(COLUMNS(['ts', 'nome', 'celular', 'email', 'endereco', 'bairro', 'cep']), e' \t'), ''), 'NA'),
    coalesce(len([answer FOR answer IN answers IF trim(answer, e' \t') NOT IN ('', 'NA')]), 0)::INTEGER AS n_answers
FROM chosen SEMI JOIN form_rounds USING (round_id)
