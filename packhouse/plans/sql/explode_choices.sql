SELECT response_id, item_no, generate_subscripts(string_split(resp, ', '), 1)::INTEGER AS choice_no,
    round_id, produto, unnest(string_split(resp, ', ')) AS choice
FROM {read_answers}
WHERE is_pulp
