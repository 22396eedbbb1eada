SELECT response_id, item_no, coalesce(replace(qt::VARCHAR, '.', ','), 'NA') AS printed_qt FROM {price_lines}
