SELECT round_id, export_id, n_rows, list_count(headers) AS n_items, n_rows * list_count(headers) AS n_cells,
    count(resp) AS n_answered
FROM {current_downloads} LEFT JOIN {stage_round} USING (round_id, export_id)
GROUP BY ALL
