SELECT cells.*, produto, medida, preco
FROM {answered_cells} AS cells LEFT JOIN {price_catalog} USING (round_id, item_no)
