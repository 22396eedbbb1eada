SELECT response_id, round_id,
    coalesce(nome, 'NA') || ' (' || coalesce(bairro, 'NA') || ') ' || coalesce(celular, 'NA') AS contact_line
FROM {cleaned_responses}
