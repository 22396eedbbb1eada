WITH offered AS (
    SELECT round_id, product, unit, min(preco) AS preco, bool_or(promo) AS promo FROM {product_offers} GROUP BY ALL
), sold AS (
    SELECT round_id, product, unit, count(DISTINCT response_id) AS orders, sum(qt) AS quantity
    FROM {purchase_facts} GROUP BY ALL
)
SELECT round_id, product, unit, hub_id, delivery_date, round_no, preco, promo, n_responses,
    coalesce(orders, 0) AS n_orders, coalesce(quantity, 0)::DECIMAL(22, 1) AS qt,
    avg(qt::DOUBLE) OVER (PARTITION BY hub_id, product, unit ORDER BY round_no ROWS 3 PRECEDING) AS moving_qt
FROM offered JOIN {round_calendar} USING (round_id) LEFT JOIN sold USING (round_id, product, unit)
