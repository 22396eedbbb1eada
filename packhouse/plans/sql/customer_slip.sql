SELECT round_id, line_no, nome, c1, c2, c3, c4, c5 FROM {stack_sections} WHERE nome = {busiest_customer}
