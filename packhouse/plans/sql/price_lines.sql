SELECT response_id, item_no, round_id, nome, resp,
    CASE WHEN is_pulp THEN produto || ' (' || resp || ')' ELSE produto END AS produto, medida, preco, qt, total
FROM {read_answers}
