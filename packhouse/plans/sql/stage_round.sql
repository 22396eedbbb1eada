SELECT round_id, export_id, row_no, item_no::INTEGER AS item_no, nome, headers[item_no] AS header, resp
FROM (
    SELECT export_id, row_no, nome, generate_subscripts(answers, 1) AS item_no, unnest(answers) AS resp
    FROM {bind_identity}
)
JOIN {current_downloads} USING (export_id)
WHERE header IS NOT NULL
