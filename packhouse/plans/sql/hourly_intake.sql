-- Orders and their value per hub and hour, counting double clicks once.
WITH orders AS (
    SELECT hub_id, round_id, nome, sent_at, count(*) AS n, max(priced_total) AS worth
    FROM {order_totals} JOIN form_rounds USING (round_id)
    WHERE sent_at IS NOT NULL
    GROUP BY ALL
)
SELECT hub_id, date_trunc('hour', sent_at) AS hour_start, sum(n)::BIGINT AS n_responses, count(*) AS n_orders,
    sum(worth)::DECIMAL(35, 3) AS order_value
FROM orders
GROUP BY ALL
