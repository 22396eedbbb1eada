SELECT round_id, item_no, header, produto, medida, preco FROM {parsed_headers}
