-- Product, unit and price of every listed item. The unit is found by position, not by pattern.
WITH located AS (
    SELECT *,
        list_max([i FOR i IN range(1, length(label) + 1) IF label[i] = ')']) AS closing,
        list_max([i FOR i IN range(1, closing - 1) IF label[i] = '(']) AS opening
    FROM {split_header}
)
SELECT round_id, item_no, header, label, price_text, opening IS NOT NULL AS has_unit,
    CASE WHEN has_unit THEN left(label, opening - 1) || substr(label, closing + 1) ELSE label END AS produto,
    CASE WHEN has_unit THEN substr(label, opening + 1, closing - opening - 1) ELSE label END AS medida,
    CASE WHEN regexp_full_match(price_text, ' *\d*[.,]?\d* *') AND regexp_matches(price_text, '\d')
        THEN try_cast(replace(trim(price_text, ' '), ',', '.') AS DECIMAL(12, 2)) END AS preco
FROM located
