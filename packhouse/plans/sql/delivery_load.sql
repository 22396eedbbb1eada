SELECT hub_id, delivery_date, lower(bairro) AS district,
    CASE WHEN layout = 'window' THEN lower(entrega) END AS time_window,
    count(*) AS n_drops, sum(n_packed)::BIGINT AS n_lines, max(n_packed) AS max_lines
FROM {slip_summaries}
WHERE n_packed > 0
GROUP BY ALL
