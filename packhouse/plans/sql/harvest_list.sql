SELECT delivery_date, product, unit, sum(qt)::DECIMAL(22, 1) AS qt,
    count(DISTINCT response_id) AS n_orders, count(DISTINCT hub_id) AS n_hubs
FROM {harvest_lines}
GROUP BY ALL
