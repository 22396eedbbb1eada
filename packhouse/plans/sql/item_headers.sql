SELECT round_id, item_no, header, is_basket FROM {form_items}
