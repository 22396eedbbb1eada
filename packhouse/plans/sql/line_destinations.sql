-- The order lines with the table that each belongs in.
SELECT response_id, item_no, round_id, nome, produto, qt, total,
    CASE WHEN total IS NULL THEN 'quarantine' ELSE 'priced' END AS destination
FROM {price_lines}
