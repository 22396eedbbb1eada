SELECT response_id, item_no, resp, number FROM {read_answers}
