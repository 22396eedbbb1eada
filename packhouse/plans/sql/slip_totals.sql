SELECT round_id, nome,
    coalesce(replace(qt::VARCHAR, '.', ','), 'NA') AS printed_qt,
    'R$ ' || coalesce(replace(round(total, 2)::VARCHAR, '.', ','), 'NA') AS printed_total
FROM {slip_summaries}
