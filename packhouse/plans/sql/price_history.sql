WITH days AS (
    SELECT hub_id, product, unit, delivery_date, min(preco) AS preco FROM {product_offers} GROUP BY ALL
), starts AS (
    SELECT *, row_number() OVER series AS day_no, count(*) OVER (PARTITION BY hub_id, product, unit) AS all_days
    FROM days
    WINDOW series AS (PARTITION BY hub_id, product, unit ORDER BY delivery_date)
    QUALIFY preco IS DISTINCT FROM lag(preco) OVER series
)
SELECT hub_id, product, unit, (row_number() OVER series)::INTEGER AS period_no, preco, delivery_date AS valid_from,
    lead(delivery_date) OVER series AS valid_to, coalesce(lead(day_no) OVER series, all_days + 1) - day_no AS n_days
FROM starts
WINDOW series AS (PARTITION BY hub_id, product, unit ORDER BY delivery_date)
