WITH superseded AS (FROM form_exports ANTI JOIN {current_downloads} USING (export_id)),
revised AS (WITH form_exports AS (FROM superseded) FROM {current_downloads}),
older AS (WITH form_exports AS (FROM superseded) FROM {downloaded_slips}),
newer AS (FROM {downloaded_slips} SEMI JOIN revised USING (round_id))
SELECT coalesce(n.round_id, o.round_id) AS round_id, coalesce(n.nome, o.nome) AS nome,
    CASE WHEN o.round_id IS NULL THEN 'new'
        WHEN n.round_id IS NULL THEN 'cancelled'
        WHEN o.goods IS DISTINCT FROM n.goods THEN 'order'
        WHEN o.contact <> n.contact THEN 'contact' END AS change,
    o.amount AS old_amount, n.amount AS new_amount
FROM older AS o FULL JOIN newer AS n ON o.round_id = n.round_id AND o.nome IS NOT DISTINCT FROM n.nome
WHERE change IS NOT NULL
