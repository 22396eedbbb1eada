SELECT round_id, nome, item_no, response_id,
    coalesce(produto, 'NA') AS c1, coalesce(medida, 'NA') AS c2, printed_preco AS c3,
    coalesce(CASE WHEN layout = 'window' THEN rtrim(rtrim(qt::VARCHAR, '0'), '.')
        ELSE replace(qt::VARCHAR, '.', ',') END, 'NA') AS c4,
    printed_total AS c5
FROM {price_lines} JOIN {format_money} USING (response_id, item_no) JOIN form_rounds USING (round_id)
