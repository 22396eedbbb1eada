SELECT response_id, item_no, resp, qt FROM {price_lines}
