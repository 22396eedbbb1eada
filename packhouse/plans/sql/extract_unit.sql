SELECT round_id, item_no, label, medida FROM {parsed_headers}
