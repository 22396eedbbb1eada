SELECT export_id, round_id, status,
    CASE status WHEN 'missing_header' THEN missing WHEN 'repeated_header' THEN repeated END AS header, n_rows
FROM {download_verdicts}
