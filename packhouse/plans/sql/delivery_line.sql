SELECT response_id, round_id,
    coalesce(endereco, 'NA') || ' -' || coalesce(regexp_replace(entrega, 'entre', '', 'gi'), 'NA')
        AS delivery_line
FROM {cleaned_responses}
