SELECT response_id AS row_id, item_no, round_id, nullif(nullif(trim(nome, e' \t'), ''), 'NA') AS nome, header,
    nullif(nullif(trim(answers[item_no], e' \t'), ''), 'NA') AS resp
FROM {wide_sheet_rows} JOIN {header_table} USING (round_id)
WHERE header IS NOT NULL AND item_no <= len(answers)
