SELECT response_id, round_id, nome, cesta, count(basket) AS n_mentioned,
    CASE WHEN count(basket) = 1 THEN min(basket) END AS likely_basket
FROM {cleaned_responses}
JOIN form_rounds USING (round_id)
LEFT JOIN basket_options ON contains(lower(cesta), lower(split_part(choice_text, ' (', 1)))
WHERE layout = 'basket' AND cesta IS NOT NULL AND cesta NOT IN (SELECT choice_text FROM basket_options)
GROUP BY ALL
