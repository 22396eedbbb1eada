SELECT response_id, item_no, round_id, nome, header,
    CASE WHEN is_basket THEN (cesta = choice_text)::INTEGER::VARCHAR
        ELSE nullif(nullif(trim(answers[item_no], e' \t'), ''), 'NA') END AS resp
FROM {cleaned_responses} JOIN {form_items} USING (round_id)
WHERE resp IS NOT NULL
