SELECT round_id, nome, response_id, contact_line, payment_line, address_line FROM {slip_summaries}
