SELECT round_id, export_id, CASE WHEN export_id = first_arrival THEN 1 ELSE 2 END AS built_in_run,
    count(*) FILTER (report = 'pedidos') AS slip_rows,
    count(*) FILTER (report = 'produtos') - 1 AS product_rows,
    count(*) FILTER (report = 'clientes') - 1 AS customer_rows
FROM {downloaded_reports}
JOIN (SELECT round_id, min(export_id) AS first_arrival FROM form_exports GROUP BY round_id) USING (round_id)
GROUP BY ALL
