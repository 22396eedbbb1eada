-- Every cleaned item header with its position, blank ones included.
SELECT round_id, generate_subscripts(headers, 1)::INTEGER AS item_no,
    nullif(nullif(trim(unnest(headers), e' \t'), ''), 'NA') AS header
FROM form_rounds
