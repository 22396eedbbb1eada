SELECT round_id, item_no, hub_id, delivery_date,
    lower(trim(split_part(produto, ' - PROMOÇÃO', 1), ' ')) AS product,
    lower(trim(split_part(medida, ' - PROMOÇÃO', 1), ' ')) AS unit,
    preco, contains(header, 'PROMOÇÃO') AS promo, is_basket
FROM {price_catalog} JOIN {item_headers} USING (round_id, item_no, header) JOIN form_rounds USING (round_id)
WHERE preco IS NOT NULL
