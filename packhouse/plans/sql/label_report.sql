SELECT round_id, produto AS "Produto", medida AS "Medida", valor_unitario AS "Valor unitário",
    quantidade_total AS "Quantidade total", valor_total AS "Valor total"
FROM {product_totals}
