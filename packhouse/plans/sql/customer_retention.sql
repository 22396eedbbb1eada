WITH active AS (
    SELECT *, min(delivery_month) OVER (PARTITION BY hub_id, nome) AS cohort_month,
        max(delivery_month) OVER (PARTITION BY hub_id) AS last_month
    FROM (SELECT DISTINCT hub_id, nome, delivery_month FROM {monthly_purchases} WHERE nome IS NOT NULL)
), months AS (
    SELECT hub_id, cohort_month,
        unnest(generate_series(0, date_diff('month', cohort_month, last_month))) AS months_since
    FROM (SELECT DISTINCT hub_id, cohort_month, last_month FROM active)
)
SELECT hub_id, cohort_month, months_since::INTEGER AS months_since, count(DISTINCT nome) AS cohort_size,
    count(*) FILTER (date_diff('month', cohort_month, delivery_month) = months_since) AS n_active,
    n_active / cohort_size AS retention
FROM months JOIN active USING (hub_id, cohort_month)
GROUP BY hub_id, cohort_month, months_since
