WITH points AS (
    SELECT product, unit, hub_id, ln(preco::DOUBLE) AS x, ln((n_orders + 0.5) / n_responses) AS y,
        x - avg(x) OVER hub AS dx, y - avg(y) OVER hub AS dy
    FROM {product_demand}
    WHERE preco > 0
    WINDOW hub AS (PARTITION BY product, unit, hub_id)
    QUALIFY count(DISTINCT preco) OVER hub > 1
)
SELECT product, unit, count(*) AS n_points, count(DISTINCT hub_id) AS n_hubs, sum(dx * dy) / sum(dx * dx) AS elasticity
FROM points
GROUP BY ALL
HAVING count(*) >= 5
