WITH steps AS (
    SELECT round_id, export_id, lag(export_id) OVER (PARTITION BY round_id ORDER BY downloaded_at, export_id) AS before
    FROM {download_verdicts} WHERE status = 'accepted'
), sheet_rows AS (
    SELECT export_id AS source, row_no, ts, nome,
        row_number() OVER (PARTITION BY export_id, ts, nome ORDER BY row_no) AS k,
        to_json([celular, email, endereco, bairro, cep, pagamento, entrega, cesta] || answers)::VARCHAR AS content
    FROM {bind_identity}
),
older AS (SELECT * FROM steps JOIN sheet_rows ON source = before),
newer AS (SELECT * FROM steps JOIN sheet_rows ON source = export_id)
SELECT coalesce(n.round_id, o.round_id) AS round_id, coalesce(n.export_id, o.export_id) AS export_id,
    CASE WHEN o.row_no IS NULL THEN 'insert' WHEN n.row_no IS NULL THEN 'delete' ELSE 'update' END AS change,
    o.row_no AS old_row_no, n.row_no AS new_row_no, coalesce(n.ts, o.ts) AS ts, coalesce(n.nome, o.nome) AS nome
FROM older AS o FULL JOIN newer AS n
    ON o.export_id = n.export_id AND o.k = n.k AND o.ts IS NOT DISTINCT FROM n.ts AND o.nome IS NOT DISTINCT FROM n.nome
WHERE o.content IS DISTINCT FROM n.content
