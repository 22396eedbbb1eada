SELECT response_id, item_no, resp, is_pulp, says_half FROM {read_answers}
