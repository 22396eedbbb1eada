WITH sheets AS {downloaded_rounds}, submissions AS {downloaded_responses},
records AS (
    SELECT round_id, report, row_no, [c1, c2, c3, c4, c5][:if(report = 'clientes', 3, 5)] AS cells
    FROM {downloaded_reports}
    UNION ALL
    SELECT round_id, 'repetidos', 0, ['nome', 'qt_dist_ts'] FROM sheets
    UNION ALL
    SELECT round_id, 'repetidos', row_number() OVER (ORDER BY nome NULLS LAST), [coalesce(nome, 'NA'), qt_dist_ts::TEXT]
    FROM (WITH form_responses AS (FROM submissions) FROM {submission_audit})
    WHERE qt_dist_ts > 1
),
lines AS (
    SELECT *, [if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', cell) FOR cell IN cells]
        AS written
    FROM records
),
named AS (
    SELECT round_id, title, unnest(['pedidos', 'produtos', 'clientes', 'repetidos']) AS report,
        if(ends_with(file_name, '.csv'), left(file_name, -4), file_name) AS stem
    FROM sheets
)
SELECT round_id, report, title,
    if(contains(stem, 'respostas'), replace(stem, 'respostas', report), stem || '_' || report) || '.csv' AS file_name,
    count(row_no) AS n_records,
    coalesce(string_agg(array_to_string(written, ',') || e'\n', '' ORDER BY row_no), '') AS csv_text
FROM named LEFT JOIN lines USING (round_id, report)
GROUP BY round_id, report, title, stem
