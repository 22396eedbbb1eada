SELECT export_id, round_id, downloaded_at,
    if(export_id = min(export_id) OVER (PARTITION BY round_id), 1, 2) AS landed_in_run,
    strlen(csv_text) AS n_bytes, sha256(csv_text) AS sha256
FROM (SELECT DISTINCT * FROM form_exports)
