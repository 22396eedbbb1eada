WITH filled AS (
    SELECT export_id, row_no, generate_subscripts(cells, 1)::INTEGER AS col_no,
        unnest(header_record) AS header, unnest(cells) AS cell
    FROM {scan_exports} JOIN {download_verdicts} USING (export_id)
)
SELECT export_id, row_no, col_no, coalesce(header, 'X' || col_no) AS column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) OVER sheet_column THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) OVER sheet_column THEN 'decimal'
        ELSE 'text' END AS guessed_type,
    cell
FROM filled
WHERE row_no > 0 AND cell IS NOT NULL
WINDOW sheet_column AS (PARTITION BY export_id, col_no)
