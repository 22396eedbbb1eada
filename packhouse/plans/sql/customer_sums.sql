-- The exact sums behind the customer report.
SELECT round_id, nome, count(*) AS n_lines,
    CASE WHEN count(qt) = count(*) THEN sum(qt) END::DECIMAL(22, 1) AS qt,
    CASE WHEN count(total) = count(*) THEN sum(total) END::DECIMAL(35, 3) AS total
FROM {price_lines}
GROUP BY ALL
