-- The purchases with ready baskets broken into their contents.
WITH facts AS {purchase_facts}
SELECT * FROM facts WHERE NOT is_basket
UNION ALL
SELECT facts.* REPLACE (content AS product, 'cesta' AS unit)
FROM facts JOIN {form_items} USING (round_id, item_no) JOIN {basket_contents} USING (basket)
