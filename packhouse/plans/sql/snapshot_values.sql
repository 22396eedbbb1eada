-- The size and value of each round's current download.
WITH sheets AS {downloaded_rounds}, submissions AS {downloaded_responses}
SELECT round_id, export_id, count(response_id) AS n_responses,
    count(DISTINCT nome) + (count(nome) < count(response_id))::INTEGER AS n_customers,
    coalesce(sum(n_lines), 0)::BIGINT AS n_lines, coalesce(sum(n_unpriced), 0)::BIGINT AS n_unpriced,
    coalesce(sum(priced_total), 0)::DECIMAL(35, 3) AS priced_total
FROM sheets LEFT JOIN (
    WITH form_rounds AS (FROM sheets), form_responses AS (FROM submissions)
    FROM {order_totals}
) USING (round_id)
GROUP BY ALL
