SELECT round_id, item_no, header FROM {split_header}
