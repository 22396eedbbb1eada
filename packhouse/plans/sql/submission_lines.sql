SELECT response_id, item_no, s.* EXCLUDE (response_id), produto, medida, preco, qt, total
FROM {price_lines} JOIN {submissions} AS s USING (response_id)
