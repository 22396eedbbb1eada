-- Each round's newest accepted download, with its item headers.
SELECT round_id, export_id, header_record, n_rows,
    [name FOR name IN header_record IF name IS NULL OR NOT list_contains(required, name)] AS headers
FROM {download_verdicts}
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY round_id ORDER BY downloaded_at DESC, export_id DESC) = 1
