-- The records of all three reports of every round, as they are written.
SELECT round_id, 'pedidos' AS report, row_no, c1, c2, c3, c4, c5 FROM {routed_slips}
UNION ALL
SELECT round_id, 'produtos', 1, 'Produto', 'Medida', 'Valor unitário', 'Quantidade total', 'Valor total'
FROM form_rounds
UNION ALL
SELECT round_id, 'produtos', row_no + 1, coalesce(produto, 'NA'), coalesce(medida, 'NA'), valor_unitario,
    coalesce(quantidade_total, 'NA'), valor_total
FROM {product_totals}
UNION ALL
SELECT round_id, 'clientes', 1, 'Cliente', 'Quantidade total', 'Valor total', NULL, NULL FROM form_rounds
UNION ALL
SELECT round_id, 'clientes', row_no + 1, coalesce(cliente, 'NA'), coalesce(quantidade_total, 'NA'),
    valor_total, NULL, NULL
FROM {customer_totals}
