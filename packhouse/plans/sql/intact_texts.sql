-- Each download once, without its byte order mark, up to the record in which its quoting breaks.
SELECT export_id, true AS well_formed,
    regexp_extract(
        if(starts_with(csv_text, chr(65279)), substr(csv_text, 2), csv_text),
        '^(("([^"]|"")*"|[^",\n]*)(,("([^"]|"")*"|[^",\n]*))*(\r?\n|$))*'
    ) AS text
FROM (SELECT DISTINCT * FROM form_exports)
