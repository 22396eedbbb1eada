WITH sheet_cells AS (
    SELECT round_id, generate_subscripts(cells, 1)::INTEGER AS col_no, unnest(header_record) AS header,
        CASE WHEN row_no > 0 THEN unnest(cells) END AS cell
    FROM {scan_exports} JOIN {current_downloads} USING (export_id)
)
SELECT round_id, col_no, header, count(cell) AS n_filled, count(DISTINCT cell) AS n_distinct,
    max(length(cell))::INTEGER AS max_length,
    CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
        ELSE 'text' END AS guessed_type,
    count(*) FILTER (regexp_full_match(cell, '0[0-9]+')) AS n_leading_zero
FROM sheet_cells
GROUP BY ALL
