WITH items AS (
    SELECT round_id, item_no, i.header, is_basket, produto IS NOT NULL AS listed, preco, has_unit,
        row_number() OVER (PARTITION BY round_id, i.header ORDER BY item_no) AS copy_no
    FROM {item_headers} AS i LEFT JOIN {parsed_headers} USING (round_id, item_no)
), defects AS (
    SELECT *, 'excluded' AS defect FROM items WHERE NOT listed AND contains(header, 'R$')
    UNION ALL SELECT *, 'no_price' FROM items WHERE listed AND preco IS NULL
    UNION ALL SELECT *, 'zero_price' FROM items WHERE preco = 0
    UNION ALL SELECT *, 'no_unit' FROM items WHERE preco IS NOT NULL AND NOT is_basket AND NOT has_unit
    UNION ALL SELECT *, 'repeated' FROM items WHERE copy_no > 1
)
SELECT round_id, item_no, defect, defects.header, count(resp) AS n_answers
FROM defects LEFT JOIN {answered_cells} USING (round_id, item_no)
GROUP BY ALL
