SELECT response_id, item_no, qt, preco, total FROM {price_lines}
