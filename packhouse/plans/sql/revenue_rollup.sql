SELECT CASE grouping(hub_id, delivery_month, product)
        WHEN 0 THEN 'hub_month_product' WHEN 1 THEN 'hub_month'
        WHEN 3 THEN 'hub' WHEN 5 THEN 'month' ELSE 'all' END AS grain,
    hub_id, delivery_month, product, count(*) AS n_lines, count(DISTINCT response_id) AS n_orders,
    count(DISTINCT nome) AS n_customers, sum(total)::DECIMAL(35, 3) AS revenue
FROM {monthly_purchases}
GROUP BY GROUPING SETS ((hub_id, delivery_month, product), (hub_id, delivery_month), (hub_id), (delivery_month), ())
HAVING count(*) > 0
