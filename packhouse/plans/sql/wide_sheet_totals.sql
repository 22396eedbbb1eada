WITH plain_rounds AS (SELECT * REPLACE ('wide' AS layout) FROM form_rounds)
FROM (
    WITH form_rounds AS (FROM plain_rounds), form_responses AS {wide_sheet_rows}
    FROM {product_sums}
)
