SELECT response_id, item_no, resp, produto FROM {price_lines}
