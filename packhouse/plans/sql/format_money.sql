SELECT response_id, item_no,
    'R$ ' || coalesce(replace(preco::VARCHAR, '.', ','), 'NA') AS printed_preco,
    'R$ ' || coalesce(replace(round(total, 2)::VARCHAR, '.', ','), 'NA') AS printed_total
FROM {price_lines}
