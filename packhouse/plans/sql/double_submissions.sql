WITH ordered AS (SELECT response_id, list((item_no, resp) ORDER BY item_no) AS cells FROM {answered_cells} GROUP BY ALL)
SELECT response_id, r.round_id, r.nome,
    min(response_id) OVER (PARTITION BY r.round_id, r.nome, celular, email, endereco, bairro, cep, pagamento, cells)
        AS original_id,
    total AS overcharge
FROM {cleaned_responses} AS r JOIN ordered USING (response_id) JOIN {order_totals} USING (response_id)
WHERE r.nome IS NOT NULL
QUALIFY response_id > original_id
