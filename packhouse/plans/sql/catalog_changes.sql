WITH prices AS (
    SELECT round_id AS source, hub_id, delivery_date, product, unit, min(preco) AS preco
    FROM {product_offers} GROUP BY ALL
), steps AS (
    SELECT source AS round_id, lag(source) OVER (PARTITION BY hub_id ORDER BY delivery_date, source) AS prev_round_id
    FROM (SELECT DISTINCT source, hub_id, delivery_date FROM prices)
    QUALIFY prev_round_id IS NOT NULL
),
older AS (SELECT steps.*, hub_id, product, unit, preco AS old_preco FROM steps JOIN prices ON source = prev_round_id),
newer AS (SELECT steps.*, hub_id, product, unit, preco AS new_preco FROM steps JOIN prices ON source = round_id)
SELECT round_id, product, unit, hub_id, prev_round_id,
    CASE WHEN old_preco IS NULL THEN 'added' WHEN new_preco IS NULL THEN 'removed' ELSE 'repriced' END AS change,
    old_preco, new_preco
FROM older FULL JOIN newer USING (round_id, prev_round_id, hub_id, product, unit)
WHERE old_preco IS DISTINCT FROM new_preco
