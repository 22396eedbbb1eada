SELECT * FROM {answered_cells} WHERE nome = {busiest_customer}
