SELECT response_id, item_no, round_id, hub_id, delivery_date, nome, product, unit, promo, is_basket, qt, total
FROM {price_lines} JOIN {product_offers} USING (round_id, item_no)
WHERE qt > 0 AND total IS NOT NULL
