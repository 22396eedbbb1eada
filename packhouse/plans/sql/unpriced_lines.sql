SELECT response_id, item_no, l.round_id, l.nome, celular, header, resp,
    CASE WHEN produto IS NULL THEN 'not_in_catalog' WHEN preco IS NULL THEN 'no_price' ELSE 'no_quantity' END AS reason,
    count(total) OVER (PARTITION BY l.round_id, l.nome) AS n_held
FROM {read_answers} AS l JOIN {cleaned_responses} USING (response_id)
QUALIFY total IS NULL
