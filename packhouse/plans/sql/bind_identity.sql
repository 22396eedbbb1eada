WITH bound AS (
    SELECT export_id, row_no, round_id, layout,
        [cells[list_position(header_record, name)] FOR name IN required] AS fixed,
        [cells[i] FOR i IN range(1, len(cells) + 1)
            IF header_record[i] IS NULL OR NOT list_contains(required, header_record[i])] AS answers
    FROM {scan_exports} JOIN {download_verdicts} USING (export_id)
    WHERE status = 'accepted' AND row_no > 0
)
SELECT export_id, row_no, round_id, fixed[1] AS ts, fixed[2] AS nome, fixed[3] AS celular, fixed[4] AS email,
    fixed[5] AS endereco, fixed[6] AS bairro, fixed[7] AS cep, fixed[8] AS pagamento,
    CASE WHEN layout = 'window' THEN fixed[9] END AS entrega,
    CASE WHEN layout = 'basket' THEN fixed[9] END AS cesta,
    answers
FROM bound
