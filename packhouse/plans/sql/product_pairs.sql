WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS n, count(DISTINCT response_id) OVER () AS n_orders
    FROM (SELECT DISTINCT response_id, product FROM {purchase_facts})
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) / a.n AS confidence, count(*) * a.n_orders / (a.n * b.n) AS lift
FROM bought AS a JOIN bought AS b ON a.response_id = b.response_id AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n, a.n_orders
HAVING count(*) >= 5
