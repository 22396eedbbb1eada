SELECT response_id, item_no, round_id, header, nullif(nullif(trim(answers[item_no], e' \t'), ''), 'NA') AS resp
FROM form_responses JOIN {header_table} USING (round_id)
WHERE header IS NOT NULL
