SELECT round_id, item_no, header, pieces[1] AS label, trim(pieces[2], ' ') AS price_text
FROM (
    SELECT *, regexp_split_to_array(header, CASE WHEN layout = 'window' THEN ' - R\$ ' ELSE ' - R\$ ?' END) AS pieces
    FROM {form_items}
    WHERE NOT contains(lower(header), 'pagamento')
)
