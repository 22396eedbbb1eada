-- Each download once, without its byte order mark, and whether its quoting is sound.
SELECT export_id, round_id, downloaded_at,
    CASE WHEN starts_with(csv_text, chr(65279)) THEN substr(csv_text, 2) ELSE csv_text END AS text,
    regexp_full_match(text, '("([^"]|"")*"|[^",\n]*)((,|\r?\n)("([^"]|"")*"|[^",\n]*))*') AS well_formed
FROM (SELECT DISTINCT * FROM form_exports)
