WITH offers AS {product_offers},
costs AS (SELECT round_id, product AS content, min(preco) AS cost FROM offers WHERE NOT is_basket GROUP BY ALL)
SELECT round_id, basket, preco AS basket_price, count(content) AS n_contents,
    count(content) - count(cost) AS n_unoffered,
    coalesce(sum(cost), 0)::DECIMAL(22, 2) AS contents_price,
    CASE WHEN n_unoffered = 0 THEN contents_price - preco END::DECIMAL(22, 2) AS saving
FROM offers
JOIN {form_items} USING (round_id, item_no)
LEFT JOIN {basket_contents} USING (basket)
LEFT JOIN costs USING (round_id, content)
WHERE offers.is_basket
GROUP BY round_id, basket, preco
