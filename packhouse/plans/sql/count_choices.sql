SELECT response_id, item_no, resp, n_choices FROM {read_answers}
