-- Every claim on a short supply is cut into portions of one unit, which are served pass by pass along the queue.
WITH claims AS (
    SELECT response_id, product, unit, delivery_date, sum(qt)::DECIMAL(22, 1) AS ordered
    FROM {harvest_lines} GROUP BY ALL
),
supplies AS (
    SELECT delivery_date, lower(trim(COLUMNS(['product', 'unit']), ' ')), sum(qt)::DECIMAL(22, 1) AS supply
    FROM harvest_lots WHERE qt >= 0 GROUP BY ALL
),
short AS (
    SELECT claims.*, round_id, nome, celular, email, sent_at, supply
    FROM claims JOIN supplies USING (delivery_date, product, unit) JOIN {timed_responses} USING (response_id)
    QUALIFY supply < sum(ordered) OVER (PARTITION BY delivery_date, product, unit)
),
portions AS (
    SELECT *, least(ordered - pass, 1) AS portion,
        supply + portion - sum(portion) OVER (
            PARTITION BY delivery_date, product, unit ORDER BY pass, sent_at NULLS LAST, response_id
        ) AS remaining
    FROM (SELECT *, unnest(range(least(ceil(ordered), floor(supply) + 1)::BIGINT)) AS pass FROM short)
)
SELECT *, allocated < ordered AS notify
FROM (
    SELECT response_id, product, unit, delivery_date, round_id, nome, celular, email, supply, ordered,
        sum(greatest(least(portion, remaining), 0))::DECIMAL(22, 1) AS allocated
    FROM portions GROUP BY ALL
)
