SELECT round_id, row_number() OVER (PARTITION BY round_id ORDER BY produto, medida, valor_unitario) AS row_no,
    produto, medida, valor_unitario,
    replace(regexp_replace(qt::VARCHAR, '\.0$', ''), '.', ',') AS quantidade_total,
    'R$ ' || coalesce(replace(round(total, 2)::VARCHAR, '.', ','), 'NA') AS valor_total
FROM (SELECT *, 'R$ ' || coalesce(replace(preco::VARCHAR, '.', ','), 'NA') AS valor_unitario FROM {product_sums})
