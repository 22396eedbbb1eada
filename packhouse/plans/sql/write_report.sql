SELECT coalesce(cliente, 'NA') AS cliente, coalesce(quantidade_total, 'NA') AS quantidade_total, valor_total
FROM {customer_totals}
