-- The named items of every round, ready baskets included, before and after rewriting.
WITH columns AS (
    SELECT round_id, item_no, header AS written, NULL AS basket, NULL AS choice_text FROM {header_table}
    UNION ALL
    SELECT round_id, len(headers) + row_number() OVER (PARTITION BY round_id ORDER BY slot),
        nullif(nullif(trim(basket, e' \t'), ''), 'NA'), basket, choice_text
    FROM form_rounds JOIN basket_options ON layout = 'basket' AND headers IS NOT NULL
)
SELECT round_id, item_no::INTEGER AS item_no, layout, written, basket, choice_text, basket IS NOT NULL AS is_basket,
    CASE WHEN layout = 'basket' THEN written
        .replace('PROMOÇÃO', 'PROMOÇÃO -')
        .replace('cesta_pequena', 'cesta pequena - R$ ' || {small_basket_price})
        .replace('cesta_media', 'cesta média - R$ 94,95')
        .replace('cesta_grande', 'cesta grande - R$ 156,15')
    ELSE written END AS header
FROM columns JOIN form_rounds USING (round_id)
WHERE written IS NOT NULL
