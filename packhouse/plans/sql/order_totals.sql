SELECT response_id, round_id, r.nome, sent_at, count(item_no) AS n_lines, count(item_no) - count(l.total) AS n_unpriced,
    coalesce(sum(l.total), 0)::DECIMAL(35, 3) AS priced_total,
    CASE WHEN n_unpriced = 0 THEN priced_total END AS total
FROM {timed_responses} AS r LEFT JOIN {price_lines} AS l USING (round_id, response_id)
GROUP BY response_id, round_id, r.nome, sent_at
