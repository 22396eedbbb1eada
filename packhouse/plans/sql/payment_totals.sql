SELECT round_id, lower(payment_line) AS payment, count(*) AS n_slips, count(*) - count(total) AS n_void,
    coalesce(sum(round(total, 2)), 0)::DECIMAL(35, 2) AS amount
FROM {slip_summaries}
GROUP BY ALL
