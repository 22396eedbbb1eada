SELECT * FROM {header_table} WHERE header IS NOT NULL
