-- The printed rows of the slips in `heads`, whose lines are in `bodies`. Both have round_id and slip_id.
WITH figures AS (
    SELECT round_id, slip_id, 2 AS section,
        5 + row_number() OVER (PARTITION BY round_id, slip_id ORDER BY item_no, response_id) AS line_no,
        coalesce(produto, 'NA') AS c1, coalesce(medida, 'NA') AS c2,
        'R$ ' || coalesce(replace(preco::VARCHAR, '.', ','), 'NA') AS c3, qt, total
    FROM bodies
    UNION ALL
    SELECT round_id, slip_id, 3, n_lines + 6, '', '', '', qt, total FROM heads
)
SELECT round_id, slip_id, section, line_no, c1, c2, c3,
    coalesce(CASE WHEN layout = 'window' THEN rtrim(rtrim(qt::VARCHAR, '0'), '.')
        ELSE replace(qt::VARCHAR, '.', ',') END, 'NA') AS c4,
    'R$ ' || coalesce(CASE WHEN layout = 'window' AND section = 3 THEN rtrim(rtrim(total::VARCHAR, '0'), '.')
        ELSE replace(round(total, 2)::VARCHAR, '.', ',') END, 'NA') AS c5
FROM figures JOIN form_rounds USING (round_id)
UNION ALL SELECT round_id, slip_id, 1, 1, '', '', '', '', '' FROM heads
UNION ALL SELECT round_id, slip_id, 1, 2, contact_line, '', '', '', '' FROM heads
UNION ALL SELECT round_id, slip_id, 1, 3, payment_line, '', '', '', '' FROM heads
UNION ALL SELECT round_id, slip_id, 1, 4, address_line, '', '', '', '' FROM heads
UNION ALL SELECT round_id, slip_id, 1, 5, 'Produto', 'Unidade de medida', 'Valor unitário', 'Quantidade', 'Valor total'
    FROM heads
UNION ALL SELECT round_id, slip_id, 3, n_lines + 7, '', '', 'Taxa de entrega:', '', '' FROM heads
UNION ALL SELECT round_id, slip_id, 3, n_lines + 8, '', '', '', '', '' FROM heads
