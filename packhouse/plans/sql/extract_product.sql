SELECT round_id, item_no, label, produto FROM {parsed_headers}
