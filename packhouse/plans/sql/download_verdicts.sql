-- Every download with its header record, the headers required of it and its status.
WITH files AS (
    SELECT export_id, first(cells ORDER BY row_no) AS header_record, count(*) - 1 AS n_records
    FROM {scan_exports} GROUP BY export_id
)
SELECT export_id, round_id, downloaded_at, layout, header_record,
    ['Indicação de data e hora', 'NOME COMPLETO', 'CELULAR', 'E-MAIL', 'ENDEREÇO COMPLETO', 'BAIRRO', 'CEP',
        'FORMA DE PAGAMENTO']
        || CASE layout WHEN 'window' THEN ['Preferência de Entrega'] WHEN 'basket' THEN ['CESTAS PRONTAS'] ELSE [] END
        AS required,
    [name FOR name IN required IF len([found FOR found IN header_record IF found = name]) = 0][1] AS missing,
    [name FOR name IN required IF len([found FOR found IN header_record IF found = name]) > 1][1] AS repeated,
    CASE WHEN layout IS NULL THEN 'unknown_round'
        WHEN NOT well_formed THEN 'malformed'
        WHEN n_records IS NULL THEN 'empty'
        WHEN missing IS NOT NULL THEN 'missing_header'
        WHEN repeated IS NOT NULL THEN 'repeated_header'
        ELSE 'accepted' END AS status,
    CASE WHEN status = 'accepted' THEN n_records END AS n_rows
FROM {download_texts} LEFT JOIN files USING (export_id) LEFT JOIN form_rounds USING (round_id)
