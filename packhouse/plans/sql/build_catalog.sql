SELECT round_id, item_no, header, label, price_text, produto, medida, preco FROM {parsed_headers}
