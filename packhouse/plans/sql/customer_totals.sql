SELECT round_id, row_number() OVER (PARTITION BY round_id ORDER BY nome) AS row_no, nome AS cliente,
    replace(regexp_replace(qt::VARCHAR, '\.0$', ''), '.', ',') AS quantidade_total,
    'R$ ' || coalesce(replace(round(total, 2)::VARCHAR, '.', ','), 'NA') AS valor_total
FROM {customer_sums}
