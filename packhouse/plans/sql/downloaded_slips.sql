-- What each slip of the current downloads shows: its contact lines, its sorted order lines and its amount.
WITH sheets AS {downloaded_rounds}, submissions AS {downloaded_responses}
FROM (
    WITH form_rounds AS (FROM sheets), form_responses AS (FROM submissions),
    ordered AS (
        SELECT round_id, nome, list_sort(list((produto, medida, preco, qt))) AS goods FROM {price_lines} GROUP BY ALL
    )
    SELECT s.round_id, s.nome, [contact_line, payment_line, address_line] AS contact, goods,
        round(total, 2)::DECIMAL(35, 2) AS amount
    FROM {slip_summaries} AS s LEFT JOIN ordered AS o ON s.round_id = o.round_id AND s.nome IS NOT DISTINCT FROM o.nome
)
