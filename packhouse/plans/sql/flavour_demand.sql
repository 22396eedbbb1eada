SELECT round_id, medida, nullif(lower(trim(piece, ' ')), '') AS flavour,
    count(*) AS n_packs, count(DISTINCT response_id) AS n_orders
FROM (SELECT *, unnest(string_split(resp, ',')) AS piece FROM {read_answers} WHERE is_pulp)
GROUP BY ALL
