SELECT round_id, produto, medida, valor_unitario, row_no FROM {product_totals}
