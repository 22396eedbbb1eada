SELECT round_id, nome, count(*) OVER customer AS n_responses, response_id AS last_response_id, total AS last_total,
    CASE WHEN count(total) OVER customer = n_responses THEN sum(total) OVER customer END::DECIMAL(35, 3)
        AS billed_total,
    (billed_total - total)::DECIMAL(35, 3) AS excess
FROM {order_totals}
WHERE nome IS NOT NULL
WINDOW customer AS (PARTITION BY round_id, nome)
QUALIFY n_responses > 1
    AND row_number() OVER (PARTITION BY round_id, nome ORDER BY sent_at DESC NULLS LAST, response_id DESC) = 1
