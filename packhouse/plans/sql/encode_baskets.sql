SELECT response_id, basket_no::INTEGER AS basket_no, round_id, (cesta = choice_text)::INTEGER AS chosen
FROM {cleaned_responses}
JOIN form_rounds USING (round_id)
JOIN (SELECT *, row_number() OVER (ORDER BY slot) AS basket_no FROM basket_options) ON layout = 'basket'
