-- The text is read as a series of cells, each with the comma or line end that follows it.
WITH tokens AS (
    SELECT export_id, generate_subscripts(found, 1) AS token_no, unnest(found) AS token
    FROM (
        SELECT export_id, regexp_extract_all(text || e'\r\n', '("([^"]|"")*"\r?|[^",\n]*)[,\n]') AS found
        FROM {download_texts} WHERE well_formed
    )
), cells AS (
    SELECT export_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        count(*) FILTER (ends_with(token, e'\n')) OVER (
            PARTITION BY export_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no,
        CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell
    FROM tokens
), records AS (
    SELECT export_id, line_no, list(nullif(nullif(trim(cell, e' \t'), ''), 'NA') ORDER BY token_no) AS cells
    FROM cells
    GROUP BY ALL
    HAVING count(*) > 1 OR max(raw) <> ''
)
SELECT export_id, row_number() OVER file - 1 AS row_no, list_resize(cells, first(len(cells)) OVER file) AS cells
FROM records
WINDOW file AS (PARTITION BY export_id ORDER BY line_no)
