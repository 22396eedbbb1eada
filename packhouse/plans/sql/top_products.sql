SELECT hub_id, delivery_month, (row_number() OVER (hub_month ORDER BY revenue DESC, product, unit))::INTEGER AS place,
    product, unit, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER hub_month, 0)::DOUBLE AS revenue_share
FROM (
    SELECT hub_id, delivery_month, product, unit, sum(total)::DECIMAL(35, 3) AS revenue
    FROM {monthly_purchases} GROUP BY ALL
)
WINDOW hub_month AS (PARTITION BY hub_id, delivery_month)
QUALIFY place <= 10
