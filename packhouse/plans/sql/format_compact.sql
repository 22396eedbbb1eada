SELECT round_id, cliente AS nome, quantidade_total AS printed_qt FROM {customer_totals}
