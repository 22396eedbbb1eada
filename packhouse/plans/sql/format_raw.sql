SELECT round_id, nome,
    coalesce(rtrim(rtrim(qt::VARCHAR, '0'), '.'), 'NA') AS printed_qt,
    'R$ ' || coalesce(rtrim(rtrim(total::VARCHAR, '0'), '.'), 'NA') AS printed_total
FROM {customer_sums}
