WITH damaged AS (
    SELECT export_id, round_id, layout, required
    FROM {download_verdicts} WHERE status IN ('malformed', 'missing_header')
), records AS (
    FROM {scan_exports with download_texts as intact_texts} JOIN damaged USING (export_id)
), matches AS (
    SELECT export_id, [
        [i FOR i IN range(1, len(cells) + 1)
            IF lower(regexp_replace(cells[i], '[?]|[^\x00-\x7f]', '', 'g'))
                = lower(regexp_replace(name, '[^\x00-\x7f]', '', 'g'))]
        FOR name IN required
    ] AS found
    FROM records WHERE row_no = 0
), bound AS (
    SELECT export_id, row_no, round_id, layout, [cells[i] FOR i IN flatten(found)] AS fixed,
        [cells[i] FOR i IN range(1, len(cells) + 1) IF NOT list_contains(flatten(found), i)] AS answers
    FROM records JOIN matches USING (export_id)
    WHERE row_no > 0 AND list_bool_and([len(places) = 1 FOR places IN found])
), packed AS (
    SELECT DISTINCT round_id, ts, nome FROM {downloaded_responses}
)
SELECT export_id, row_no, bound.round_id, fixed[1] AS ts, fixed[2] AS nome, fixed[3] AS celular, fixed[4] AS email,
    fixed[5] AS endereco, fixed[6] AS bairro, fixed[7] AS cep, fixed[8] AS pagamento,
    CASE WHEN layout = 'window' THEN fixed[9] END AS entrega,
    CASE WHEN layout = 'basket' THEN fixed[9] END AS cesta,
    answers, packed.round_id IS NULL AS missed
FROM bound LEFT JOIN packed ON packed.round_id = bound.round_id
    AND packed.ts IS NOT DISTINCT FROM fixed[1] AND packed.nome IS NOT DISTINCT FROM fixed[2]
