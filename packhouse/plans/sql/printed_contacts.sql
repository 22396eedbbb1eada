-- The responses of known rounds with the three contact lines that a slip would take from each.
SELECT r.*, layout, hub_id, delivery_date, contact_line, coalesce(pagamento, 'NA') AS payment_line,
    CASE WHEN layout = 'window' THEN delivery_line ELSE coalesce(endereco, 'NA') END AS address_line
FROM {cleaned_responses} AS r
JOIN {contact_line} USING (round_id, response_id)
JOIN {delivery_line} USING (round_id, response_id)
JOIN form_rounds USING (round_id)
