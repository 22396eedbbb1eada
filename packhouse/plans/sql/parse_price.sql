SELECT round_id, item_no, price_text, preco FROM {parsed_headers}
