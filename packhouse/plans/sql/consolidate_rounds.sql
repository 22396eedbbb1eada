SELECT round_id, row_no, source, ts, nome, cep, n_answers FROM {consolidated_responses}
