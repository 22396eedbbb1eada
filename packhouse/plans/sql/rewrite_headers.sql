SELECT round_id, item_no, written, header FROM {form_items}
