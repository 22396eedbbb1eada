WITH facts AS {purchase_facts},
customers AS (
    SELECT nome, ((SELECT max(delivery_date) FROM facts) - max(delivery_date))::INTEGER AS days_since,
        count(DISTINCT round_id) AS n_rounds, sum(total)::DECIMAL(35, 3) AS spend
    FROM facts WHERE nome IS NOT NULL GROUP BY nome
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY n_rounds) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM customers
