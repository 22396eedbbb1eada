WITH comparable AS (
    SELECT * FROM {product_demand} QUALIFY count(DISTINCT promo) OVER (PARTITION BY hub_id, product, unit) = 2
)
SELECT product, unit, count(DISTINCT hub_id) AS n_hubs,
    count(*) FILTER (promo) AS promo_rounds, count(*) FILTER (NOT promo) AS regular_rounds,
    sum(n_orders) FILTER (promo) / sum(n_responses) FILTER (promo) AS promo_rate,
    sum(n_orders) FILTER (NOT promo) / sum(n_responses) FILTER (NOT promo) AS regular_rate,
    promo_rate / nullif(regular_rate, 0) AS lift
FROM comparable
GROUP BY product, unit
