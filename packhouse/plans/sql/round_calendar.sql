-- The rounds with responses, numbered within their hubs.
SELECT round_id, hub_id, delivery_date, count(*) AS n_responses,
    (row_number() OVER (PARTITION BY hub_id ORDER BY delivery_date, round_id))::INTEGER AS round_no
FROM form_rounds JOIN form_responses USING (round_id)
GROUP BY round_id, hub_id, delivery_date
